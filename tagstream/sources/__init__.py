"""Readers and writers: XML files, the archive, catalog tables, CSV and scratch space."""
