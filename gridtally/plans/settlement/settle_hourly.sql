SELECT *, $result_columns() FROM align_hours
