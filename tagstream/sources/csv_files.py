"""Lossless CSV exports: RFC 4180 quoting, nulls as empty fields, empty strings as ``""``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagstream.sources.publish import finish_replacement, replace_files
from tagstream.sources.storage import Folder

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write CSV files with a header, replacing any previous export at ``path``."""
    folder = Folder(df.sparkSession, path)
    finish_replacement(folder)
    writer = df.write.options(**_CSV_OPTIONS, compression="gzip" if gzip else "none")
    replace_files(folder, folder.glob("part-*.{csv,csv.gz}"), writer.csv)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``export_csv``."""
    # The default null marker is the empty string, which would also parse a quoted "" as null.
    null_marker = uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=null_marker, mode="FAILFAST")
