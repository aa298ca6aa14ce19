"""Output storage: Parquet or catalog tables, and scratch folders on shared storage."""
