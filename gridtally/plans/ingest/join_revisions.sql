WITH system AS (SELECT * FROM measure_cells WHERE source_id = 'systemova_odchylka_mwh')
SELECT balance_zone, delivery_start, v0.value AS value_v0, v1.value AS value_v1, v2.value AS value_v2
FROM (SELECT * FROM system WHERE revision = 'V0') AS v0
FULL JOIN (SELECT * FROM system WHERE revision = 'V1') AS v1 USING (balance_zone, delivery_start)
FULL JOIN (SELECT * FROM system WHERE revision = 'V2') AS v2 USING (balance_zone, delivery_start)
