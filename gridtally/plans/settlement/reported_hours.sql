$settle(ingested_readings)
