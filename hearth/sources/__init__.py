"""Readers and writers: landed feed lines, the Parquet lake, the state lookup and
tables that are replaced in full."""
