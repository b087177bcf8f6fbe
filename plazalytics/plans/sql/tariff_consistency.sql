WITH m AS (SELECT plaza_id, max(loaded_at) AS loaded_at FROM plaza_fees GROUP BY plaza_id),
latest AS (
  SELECT DISTINCT f.plaza_id, f.loaded_at, f.row_index, f.vehicle_type, f.single_journey, f.return_journey,
         f.monthly_pass, f.local_commercial
  FROM plaza_fees f JOIN m ON f.plaza_id = m.plaza_id AND f.loaded_at = m.loaded_at
  WHERE f.vehicle_type IS NOT NULL),
c AS (SELECT plaza_id, loaded_at, vehicle_type, max(single_journey) AS single_journey,
             max(return_journey) AS return_journey, max(monthly_pass) AS monthly_pass
      FROM latest GROUP BY ALL)
SELECT plaza_id, loaded_at, vehicle_type, single_journey, return_journey, monthly_pass,
       CASE WHEN single_journey <> 0 THEN return_journey / single_journey END AS return_ratio,
       CASE WHEN single_journey <> 0 THEN monthly_pass / single_journey END AS monthly_ratio,
       coalesce(return_journey < single_journey OR monthly_pass < return_journey, false) AS inconsistent
FROM c
