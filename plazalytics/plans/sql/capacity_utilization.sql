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
), current AS (
  SELECT s.plaza_id, s.plaza_name, s.state, s.highway, s.location,
         replace(a.operation_type, '(Toll', '') AS operation_type,
         a.fee_notification_date, a.commercial_operation_date, a.fee_rule,
         coalesce(TRY_CAST(nullif(regexp_extract(a.capital_cost, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS capital_cost,
         coalesce(TRY_CAST(nullif(regexp_extract(a.revenue, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS revenue,
         coalesce(TRY_CAST(nullif(regexp_extract(a.design_capacity, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS design_capacity,
         coalesce(TRY_CAST(nullif(regexp_extract(a.traffic, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS traffic,
         coalesce(TRY_CAST(nullif(regexp_extract(a.target_traffic, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS target_traffic,
         a.operator, a.contact_phone, a.contact_name, a.loaded_at
  FROM (SELECT DISTINCT * FROM toll_summary) s JOIN latest a ON s.plaza_id = a.plaza_id AND s.plaza_name = a.plaza_name
)
SELECT plaza_id, plaza_name, state, traffic, design_capacity,
       CASE WHEN design_capacity <> 0 THEN traffic::DOUBLE / design_capacity END AS utilization,
       (design_capacity > 0 AND traffic > design_capacity) AS over_capacity
FROM current
