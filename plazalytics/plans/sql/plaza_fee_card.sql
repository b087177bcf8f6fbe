WITH m AS (SELECT plaza_id, max(loaded_at) AS loaded_at FROM plaza_fees GROUP BY plaza_id),
latest AS (
  SELECT DISTINCT f.plaza_id, f.loaded_at, f.row_index, f.vehicle_type, f.single_journey, f.return_journey,
         f.monthly_pass, f.local_commercial
  FROM plaza_fees f JOIN m ON f.plaza_id = m.plaza_id AND f.loaded_at = m.loaded_at
  WHERE f.vehicle_type IS NOT NULL),
per_class AS (SELECT plaza_id, loaded_at, vehicle_type, max(single_journey) AS fee FROM latest GROUP BY ALL)
SELECT plaza_id, loaded_at, map_from_entries(list({'k': vehicle_type, 'v': fee} ORDER BY vehicle_type)) AS fees
FROM per_class GROUP BY plaza_id, loaded_at
