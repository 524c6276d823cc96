SELECT date, mid, uid, os, appid, area, ch, vs, ts, event_time, hour, minute, kafka_partition, kafka_offset
FROM startups s WHERE NOT EXISTS (SELECT 1 FROM dau_seen d WHERE d.date = s.date AND d.mid = s.mid)
QUALIFY row_number() OVER (PARTITION BY date, mid ORDER BY ts, kafka_partition, kafka_offset) = 1
