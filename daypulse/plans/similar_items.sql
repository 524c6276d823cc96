SELECT itemid, CAST(rank AS INTEGER) AS rank, other_itemid, shared_devices, similarity
FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY similarity DESC, other_itemid) AS rank
    FROM (
        SELECT p.itemid, p.other_itemid, p.shared_devices, p.shared_devices / (a.n + b.n - p.shared_devices) AS similarity
        FROM (
            SELECT x.itemid, y.itemid AS other_itemid, count(DISTINCT x.mid) AS shared_devices
            FROM (SELECT DISTINCT itemid, mid FROM events WHERE evid = 'clickItem') x
            JOIN (SELECT DISTINCT itemid, mid FROM events WHERE evid = 'clickItem') y ON x.mid = y.mid AND x.itemid <> y.itemid
            GROUP BY x.itemid, y.itemid
        ) p
        JOIN (SELECT itemid, count(DISTINCT mid) AS n FROM events WHERE evid = 'clickItem' GROUP BY itemid) a ON a.itemid = p.itemid
        JOIN (SELECT itemid, count(DISTINCT mid) AS n FROM events WHERE evid = 'clickItem' GROUP BY itemid) b ON b.itemid = p.other_itemid
    )
)
WHERE rank <= 10
