SELECT CAST(rank AS INTEGER) AS rank, mid, messages, messages / total AS share FROM (
    SELECT mid, messages, sum(messages) OVER () AS total,
           row_number() OVER (ORDER BY messages DESC, mid) AS rank
    FROM (SELECT mid, count(*) AS messages FROM (
            SELECT DISTINCT topic, kafka_partition, kafka_offset, mid FROM log_typed
            WHERE obj IS NOT NULL AND mid IS NOT NULL AND mid <> '')
          GROUP BY mid)
) WHERE rank <= 10
