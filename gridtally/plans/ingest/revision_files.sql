SELECT *
FROM (VALUES ('odchylky_v0.csv', 'V0'), ('odchylky_v1.csv', 'V1'), ('odchylky_v2.csv', 'V2'))
    AS known (file_name, label)
