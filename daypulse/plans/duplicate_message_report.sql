SELECT topic, rows, messages, "values", rows - messages AS repeated_rows, messages - "values" AS retried FROM (
    SELECT topic, count(*) AS rows, count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
           count(DISTINCT coalesce(value, chr(0) || 'null')) AS "values"
    FROM (SELECT topic, kafka_partition, kafka_offset, value FROM log_messages
          UNION ALL SELECT 'orders', kafka_partition, kafka_offset, value FROM order_messages)
    GROUP BY topic
)
