SELECT *
FROM portfolio_data_head
WHERE commodity = 'EE'
  AND type IN ('Aktualni', 'prediction')
  AND name IN (SELECT name FROM volume_roles)
