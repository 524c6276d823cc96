SELECT date, sum(n) AS startups, sum(n_late) AS late, count(*) FILTER (WHERE n = n_late) AS late_only_devices,
       max(max_delay) AS max_delay_ms
FROM (SELECT date, mid, count(*) AS n,
             count(*) FILTER (WHERE epoch_ms(kafka_time) - ts > 93600000) AS n_late,
             max(epoch_ms(kafka_time) - ts) AS max_delay
      FROM startups_once GROUP BY date, mid)
GROUP BY date
