SELECT reason, count(*) AS messages FROM (
    SELECT DISTINCT kafka_partition, kafka_offset, reason FROM order_checked WHERE reason IS NOT NULL
) GROUP BY reason
