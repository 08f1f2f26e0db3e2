"""Readers for source feeds: Parquet tables, CSV and JSON extracts, and delivered files."""
