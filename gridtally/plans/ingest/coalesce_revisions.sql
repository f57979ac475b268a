SELECT balance_zone, delivery_start, value_current FROM current_revision
