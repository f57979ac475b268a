"""Settlement reports and chart data."""
