SELECT pgid, npgid, count(*) AS transitions, count(DISTINCT mid) AS devices
FROM events_once WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY pgid, npgid
