"""Readers: Parquet and CSV exports, typed input schemas and zip archives."""
