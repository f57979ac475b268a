"""Typed data stores and the jobs that keep them up to date."""
