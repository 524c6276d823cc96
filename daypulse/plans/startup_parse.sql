SELECT kafka_partition, kafka_offset,
    CASE WHEN obj IS NULL THEN 'bad_json'
         WHEN typ IS NULL OR typ <> 'startup' THEN 'bad_type'
         WHEN mid IS NULL OR mid = '' THEN 'no_mid'
         WHEN ts IS NULL THEN 'bad_ts' END AS reason,
    mid, uid,
    CASE WHEN v THEN ts END AS ts,
    CASE WHEN v THEN CAST(epoch_ms(ts) AS DATE) END AS date,
    CASE WHEN v THEN strftime(epoch_ms(ts), '%H') END AS hour,
    CASE WHEN v THEN strftime(epoch_ms(ts), '%M') END AS minute,
    CASE WHEN v THEN strftime(epoch_ms(ts), '%Y-%m-%d %H:%M') END AS time_text
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) *,
             obj IS NOT NULL AND typ = 'startup' AND mid <> '' AND ts IS NOT NULL AS v
      FROM log_typed WHERE topic = 'app_startup')
