"""Scans of landed data: parquet tables, CSV exports, inventory and state files."""
