"""Prices, system imbalance and what-if comparisons."""
