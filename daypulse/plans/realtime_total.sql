SELECT s.position, s.id, s.name,
       CAST(coalesce(CASE s.id WHEN 'dau' THEN m.dau WHEN 'new_mid' THEN m.new_mid ELSE m.order_amount END, 0) AS DOUBLE) AS value
FROM summary_rows s LEFT JOIN daily_measures m ON m.date = DATE '2026-03-10'
