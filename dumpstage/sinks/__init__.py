"""Sinks other than the Parquet warehouse: relational databases, ZIP dumps and the archive."""
