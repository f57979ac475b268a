"""Data quality checks for extracts, catalogs, series and meters."""
