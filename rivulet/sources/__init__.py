"""Readers and writers: parquet tables, delimited text, zipped workbooks and point shapefiles."""
