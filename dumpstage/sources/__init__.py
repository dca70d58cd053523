"""Data sources: folders of files, ZIP archives, Parquet tables and databases."""
