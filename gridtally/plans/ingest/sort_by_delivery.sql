SELECT * FROM union_revisions ORDER BY delivery_start, balance_zone, type
