SELECT portfolio_id, balance_zone, delivery_start,
       coalesce(COLUMNS(* EXCLUDE (portfolio_id, balance_zone, delivery_start)), 0)
FROM join_align_hours
