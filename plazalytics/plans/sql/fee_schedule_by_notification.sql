WITH l AS (
  SELECT plaza_id, vehicle_type, loaded_at, max(single_journey) AS fee
  FROM plaza_fees WHERE vehicle_type IS NOT NULL AND single_journey IS NOT NULL
  GROUP BY ALL),
o AS (SELECT *, lag(fee) OVER (PARTITION BY plaza_id, vehicle_type ORDER BY loaded_at) AS old_fee FROM l),
n AS (
  SELECT plaza_id, loaded_at,
         max(CAST(coalesce(try_strptime(fee_notification_date, '%d-%b-%Y'), try_strptime(fee_notification_date, '%d-%B-%Y')) AS DATE)) AS notified_on
  FROM plaza_attributes GROUP BY ALL)
SELECT notified_on, count(*) AS revisions, count(DISTINCT plaza_id) AS plazas,
       count(*) FILTER (fee > old_fee) AS increases,
       avg(CASE WHEN old_fee <> 0 THEN 100.0 * (fee - old_fee) / old_fee END) AS avg_change_pct,
       min(loaded_at) AS first_load, max(loaded_at) AS last_load
FROM o LEFT JOIN n USING (plaza_id, loaded_at)
WHERE old_fee IS NOT NULL AND old_fee <> fee
GROUP BY notified_on
