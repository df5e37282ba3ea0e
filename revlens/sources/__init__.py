"""Reading and writing: Parquet tables, delimited text, the catalog, feature tables,
warehouse storage and training-record files."""
