SELECT date, mid, uid, os, appid, area, ch, vs, ts, event_time, hour, minute, kafka_partition, kafka_offset
FROM first_startup
