SELECT *, 'Mwh' AS unit
FROM (VALUES ('systemova_odchylka_mwh', 'system_imbalance'),
             ('regulace_plus_mwh', 'regulation_up'),
             ('regulace_minus_mwh', 'regulation_down')) AS measures (source_id, name)
