SELECT date, mid FROM dau_seen UNION SELECT date, mid FROM startups
