SELECT date, mid, load_day, ts FROM (
    SELECT date, mid, CAST(kafka_time AT TIME ZONE 'UTC' AS DATE) AS load_day, ts, kafka_partition, kafka_offset
    FROM startups s WHERE NOT EXISTS (SELECT 1 FROM dau_seen d WHERE d.date = s.date AND d.mid = s.mid)
)
QUALIFY row_number() OVER (PARTITION BY date, mid ORDER BY load_day, ts, kafka_partition, kafka_offset) = 1
