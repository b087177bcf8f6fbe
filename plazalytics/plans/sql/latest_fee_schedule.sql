SELECT DISTINCT f.plaza_id, f.loaded_at, f.row_index, f.vehicle_type, f.single_journey, f.return_journey,
       f.monthly_pass, f.local_commercial
FROM plaza_fees f
JOIN (SELECT plaza_id, max(loaded_at) AS loaded_at FROM plaza_fees GROUP BY plaza_id) m
  ON f.plaza_id = m.plaza_id AND f.loaded_at = m.loaded_at
