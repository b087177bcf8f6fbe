WITH l AS (
  SELECT plaza_id, vehicle_type, loaded_at, max(single_journey) AS fee
  FROM plaza_fees WHERE vehicle_type IS NOT NULL AND single_journey IS NOT NULL
  GROUP BY ALL),
o AS (SELECT *, lag(fee) OVER (PARTITION BY plaza_id, vehicle_type ORDER BY loaded_at) AS old_fee FROM l)
SELECT plaza_id, vehicle_type, loaded_at, old_fee, fee AS new_fee,
       CASE WHEN old_fee <> 0 THEN 100.0 * (fee - old_fee) / old_fee END AS change_pct
FROM o WHERE old_fee IS NOT NULL AND old_fee <> fee
