-- The hourly settlement rebuilt in full over the corrected values.
WITH inputs AS (SELECT * FROM upsert_series_corrections JOIN select_series USING (domain, id))
SELECT * FROM ($settle(inputs))
