"""Ingestion of the market operator's revision extracts into catalogued series."""
