"""Ingest delivered workbooks and CSV files into raw text tables."""
