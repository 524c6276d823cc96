SELECT kafka_partition, kafka_offset, date, mid, ts FROM startups_once s
WHERE NOT EXISTS (SELECT 1 FROM dau_seen d WHERE d.date = s.date AND d.mid = s.mid)
