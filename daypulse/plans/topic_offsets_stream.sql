SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, sum(n - 1)::BIGINT AS repeats
FROM (
    SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run
    FROM (
        SELECT topic, kafka_partition, kafka_offset, count(*) AS n
        FROM (SELECT topic, kafka_partition, kafka_offset FROM log_messages UNION ALL SELECT 'orders', kafka_partition, kafka_offset FROM order_messages)
        GROUP BY topic, kafka_partition, kafka_offset)
)
GROUP BY topic, kafka_partition, run
