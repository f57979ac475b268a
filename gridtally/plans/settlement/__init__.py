"""Hourly and monthly settlement, and the jobs that persist it."""
