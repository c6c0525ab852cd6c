"""Readers and writers for landing CSV files, Parquet tables, manifests and the load ledger."""
