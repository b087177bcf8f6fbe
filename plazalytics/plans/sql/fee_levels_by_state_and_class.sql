WITH latest AS (
  SELECT DISTINCT f.plaza_id, f.loaded_at, f.row_index, f.vehicle_type, f.single_journey, f.return_journey,
         f.monthly_pass, f.local_commercial
  FROM plaza_fees f
  JOIN (SELECT plaza_id, max(loaded_at) AS loaded_at FROM plaza_fees GROUP BY plaza_id) m
    ON f.plaza_id = m.plaza_id AND f.loaded_at = m.loaded_at),
s AS (SELECT DISTINCT plaza_id, state FROM toll_summary)
SELECT s.state, l.vehicle_type, count(DISTINCT l.plaza_id)::BIGINT AS plazas,
       min(l.single_journey) AS min_fee, avg(l.single_journey) AS avg_fee, max(l.single_journey) AS max_fee
FROM latest l JOIN s ON l.plaza_id = s.plaza_id
WHERE l.vehicle_type IS NOT NULL AND l.single_journey IS NOT NULL
GROUP BY s.state, l.vehicle_type
