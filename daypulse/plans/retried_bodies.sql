SELECT CAST(epoch_ms(first_ms) AS DATE) AS date, count(*) AS bodies,
       count(*) FILTER (WHERE copies >= 2) AS retried, CAST(sum(copies - 1) AS BIGINT) AS extra_copies
FROM (SELECT body, count(DISTINCT seq) AS copies, min(received_ms) AS first_ms
      FROM log_requests WHERE body IS NOT NULL AND body <> '' GROUP BY body)
GROUP BY ALL
