SELECT date, os, count(*) AS devices FROM first_startup GROUP BY date, os
