SELECT kafka_partition, kafka_offset, mid, uid, os, appid, area, evid, pgid, npgid, itemid, ts, event_time, date, hour
FROM events_once
