WITH placed AS (
  SELECT highway, plaza_id,
         regexp_extract(location, '([0-9]+)(?:\.([0-9]+))?(?:/([0-9]+))?', ['km', 'fraction', 'metres']) AS p
  FROM toll_summary WHERE regexp_matches(location, '[0-9]')),
stops AS (
  SELECT highway, plaza_id,
         min(CAST(p.km AS BIGINT) * 1000 + CAST(left(p.fraction || '000', 3) AS BIGINT) + coalesce(TRY_CAST(p.metres AS BIGINT), 0)) AS position_m
  FROM placed GROUP BY ALL),
newest AS (SELECT plaza_id, max(loaded_at) AS loaded_at FROM plaza_fees GROUP BY plaza_id),
card AS (
  SELECT plaza_id, vehicle_type, max(single_journey) AS fee
  FROM plaza_fees JOIN newest USING (plaza_id, loaded_at)
  WHERE vehicle_type IS NOT NULL GROUP BY ALL HAVING max(single_journey) IS NOT NULL)
SELECT highway, vehicle_type, plaza_id, position_m, fee,
       sum(fee) OVER (PARTITION BY highway, vehicle_type ORDER BY position_m) AS trip_fee
FROM stops JOIN card USING (plaza_id)
