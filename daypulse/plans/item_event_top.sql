SELECT date, CAST(rank AS INTEGER) AS rank, itemid, clicks FROM (
    SELECT date, itemid, clicks, row_number() OVER (PARTITION BY date ORDER BY clicks DESC, itemid) AS rank
    FROM (SELECT date, itemid, count(*) AS clicks FROM events_once
          WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY date, itemid)
) WHERE rank <= 10
