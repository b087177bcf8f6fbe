WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY plaza_id
      ORDER BY loaded_at DESC, plaza_name DESC NULLS LAST, operation_type DESC NULLS LAST,
        fee_notification_date DESC NULLS LAST, commercial_operation_date DESC NULLS LAST, fee_rule DESC NULLS LAST,
        capital_cost DESC NULLS LAST, revenue DESC NULLS LAST, concession_period DESC NULLS LAST,
        design_capacity DESC NULLS LAST, traffic DESC NULLS LAST, target_traffic DESC NULLS LAST,
        operator DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_name DESC NULLS LAST) AS rn
    FROM plaza_attributes)
  WHERE rn = 1
)
SELECT contact_phone, count(DISTINCT plaza_id)::BIGINT AS plazas, list_sort(list_distinct(list(plaza_id))) AS plaza_ids
FROM latest WHERE contact_phone IS NOT NULL GROUP BY contact_phone HAVING count(DISTINCT plaza_id) >= 2
