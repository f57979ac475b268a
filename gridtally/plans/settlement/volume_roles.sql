SELECT *
FROM (VALUES ('spotreba_a+b+ztraty', 'metering_b2b'),
             ('vspot_b2b', 'vspot_b2b'),
             ('spotreba_c', 'metering_b2c'),
             ('vspot_b2c', 'vspot_b2c'),
             ('vyroba_a+b+c', 'metering_prod'),
             ('vspot_b2b_prod', 'vspot_prod'),
             ('kladna_odchylka_mnozstvi', 'kladna_odchylka_mnozstvi'),
             ('zaporna_odchylka_mnozstvi', 'zaporna_odchylka_mnozstvi')) AS roles (name, role)
