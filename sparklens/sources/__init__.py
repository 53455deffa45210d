"""Readers and writers: Parquet tables, delimited files and keyed stores."""
