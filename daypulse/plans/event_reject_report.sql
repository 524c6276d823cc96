SELECT reason, count(*) AS messages FROM (
    SELECT DISTINCT kafka_partition, kafka_offset,
        CASE WHEN obj IS NULL THEN 'bad_json'
             WHEN typ IS NULL OR typ <> 'event' THEN 'bad_type'
             WHEN mid IS NULL OR mid = '' THEN 'no_mid'
             WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM log_typed WHERE topic = 'app_event'
) WHERE reason IS NOT NULL GROUP BY reason
