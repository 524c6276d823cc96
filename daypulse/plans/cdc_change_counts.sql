SELECT database_name, table_name, event_type, count(*) AS entries,
       CAST(sum(len(rows)) AS BIGINT) AS rows,
       count(*) FILTER (WHERE len(rows) = 0) AS empty_entries,
       CAST(coalesce(sum(coalesce(list_sum(list_transform(rows, lambda r: len(list_filter(r.after, lambda c: c.is_null)))), 0)), 0) AS BIGINT) AS null_values
FROM (SELECT * FROM change_entries QUALIFY row_number() OVER (PARTITION BY seq ORDER BY log_pos) = 1)
GROUP BY database_name, table_name, event_type
