SELECT CAST(epoch_ms(received_ms) AS DATE) AS date, strftime(epoch_ms(received_ms), '%H') AS hour, route,
       count(*) AS logs
FROM request_routed GROUP BY ALL
