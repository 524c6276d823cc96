SELECT date, evid, count(*) AS events, count(DISTINCT mid) AS devices FROM events_once GROUP BY date, evid
