$monthly(settle_hourly)
