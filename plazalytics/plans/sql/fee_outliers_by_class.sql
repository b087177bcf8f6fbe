WITH latest AS (
  SELECT DISTINCT f.plaza_id, f.loaded_at, f.row_index, f.vehicle_type, f.single_journey
  FROM plaza_fees f
  JOIN (SELECT plaza_id, max(loaded_at) AS loaded_at FROM plaza_fees GROUP BY plaza_id) m
    ON f.plaza_id = m.plaza_id AND f.loaded_at = m.loaded_at),
card AS (SELECT plaza_id, vehicle_type, max(single_journey) AS fee FROM latest
         WHERE vehicle_type IS NOT NULL GROUP BY ALL HAVING max(single_journey) IS NOT NULL),
ranked AS (SELECT vehicle_type, fee, row_number() OVER (PARTITION BY vehicle_type ORDER BY fee) AS pos,
                  count(*) OVER (PARTITION BY vehicle_type) AS n FROM card),
med AS (SELECT vehicle_type, fee AS class_median FROM ranked WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT c.plaza_id, c.vehicle_type, c.fee, m.class_median, c.fee / m.class_median AS ratio
FROM card c JOIN med m ON c.vehicle_type = m.vehicle_type
WHERE c.fee > 3 * m.class_median
