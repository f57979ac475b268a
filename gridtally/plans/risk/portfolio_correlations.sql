SELECT own.portfolio_id, balance_zone, other.portfolio_id AS partner_id, count(*) AS shared_hours,
       corr(own.odchylka_mnozstvi, other.odchylka_mnozstvi) AS correlation
FROM net_imbalance AS own
JOIN net_imbalance AS other USING (balance_zone, delivery_start)
WHERE own.portfolio_id <> other.portfolio_id
GROUP BY ALL
HAVING count(*) >= 168
   AND round(min(own.odchylka_mnozstvi), 6) < round(max(own.odchylka_mnozstvi), 6)
   AND round(min(other.odchylka_mnozstvi), 6) < round(max(other.odchylka_mnozstvi), 6)
