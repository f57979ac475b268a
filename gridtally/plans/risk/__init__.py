"""Portfolio and cross-portfolio risk."""
