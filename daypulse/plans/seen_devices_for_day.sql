SELECT date, mid FROM dau_seen WHERE date = DATE '2026-03-05'
