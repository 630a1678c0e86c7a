"""Ready-to-run jobs and reports over a directory of plant tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
use scratch space, then read the output back and return it. Each ``*_sql`` module defines the
equivalent DuckDB queries, which the tests use as a reference.
"""
