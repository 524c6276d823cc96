SELECT m.mid, coalesce(substr(min(r.member), 2), m.mid) AS group_mid,
       greatest(1, count(CASE WHEN r.member[1] = 'd' THEN 1 END)) AS devices, count(CASE WHEN r.member[1] = 'u' THEN 1 END) AS users
FROM (SELECT DISTINCT mid FROM startups) m
LEFT JOIN (
    WITH RECURSIVE together AS (
        SELECT 'd' || mid AS a, 'u' || uid AS b FROM startups WHERE uid <> '' GROUP BY mid, uid HAVING count(DISTINCT date) >= 2
    ),
    links AS (SELECT a, b FROM together UNION ALL SELECT b, a FROM together),
    reach AS (SELECT DISTINCT a AS id, a AS member FROM links UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.member)
    SELECT * FROM reach
) r ON r.id = 'd' || m.mid
GROUP BY m.mid
