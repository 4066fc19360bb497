"""Ingest landed files into raw tables, and store the same records in other formats."""
