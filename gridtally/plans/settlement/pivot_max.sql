SELECT * RENAME (metering_b2b AS "spotreba_a+b+ztraty", metering_b2c AS spotreba_c,
                 metering_prod AS "vyroba_a+b+c", vspot_prod AS vspot_b2b_prod)
FROM rename_columns
