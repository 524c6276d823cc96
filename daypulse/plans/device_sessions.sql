SELECT mid, start_ts, max(ts) AS end_ts, sum(n)::BIGINT AS events FROM (
    SELECT DISTINCT mid, ts AS start_ts, ts, 0 AS n FROM startups
    UNION ALL
    SELECT e.mid, s.ts, e.ts, 1 FROM events_once e
    ASOF LEFT JOIN (SELECT DISTINCT mid, ts FROM startups) s ON e.mid = s.mid AND e.ts >= s.ts
) GROUP BY mid, start_ts
