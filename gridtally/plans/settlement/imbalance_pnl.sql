SELECT portfolio_id, balance_zone, delivery_start, $result_columns() FROM align_hours
