SELECT portfolio_id, balance_zone, component AS preset, delivery_start,
       unnest(['pnl_balancing_' || component,
               if(component = 'portfolio', 'odchylka_mnozstvi', 'deviation_' || component),
               'system_imbalance', 'imbalance', 'counter_imbalance']) AS series,
       unnest(['[CZK]', '[MWh]', '[MWh]', '[CZK/MWH]', '[CZK/MWH]']) AS unit,
       unnest([amount, quantity, system_imbalance, imbalance, counter_imbalance]) AS value
FROM component_hours
WHERE delivery_start BETWEEN $midnight('2023-01-01') AND $midnight('2023-01-31')
