"""Forecast accuracy metrics, and models of volumes, prices and system imbalance."""
