SELECT id, delivery_start, value FROM normalize_revision
