$monthly(reported_hours)
