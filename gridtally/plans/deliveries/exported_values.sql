-- What an export holds, apart from how each number is spelled.
SELECT domain, id,
       strftime($local(delivery_start), '%Y-%m-%d %H:%M:%S')
           || '+0' || date_diff('hour', delivery_start, $local(delivery_start)) || ':00' AS time_text,
       value
FROM largest_readings
