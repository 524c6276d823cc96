SELECT hour, dau, CAST(row_number() OVER (ORDER BY dau DESC, hour) AS INTEGER) AS rank FROM (
    SELECT hour, count(*) AS dau FROM first_startup WHERE date = DATE '2026-03-10' GROUP BY hour)
