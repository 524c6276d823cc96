SELECT kafka_partition, kafka_offset, mid, uid, evid, pgid, npgid, itemid, ts, date, hour FROM events_once
