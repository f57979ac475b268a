$monthly(corrected_hours)
