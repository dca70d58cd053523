"""Storage layer: Parquet directories and the metadata that tracks which ones are committed."""
