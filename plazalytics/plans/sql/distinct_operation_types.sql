WITH merged AS (
  SELECT s.plaza_id, s.plaza_name, s.state, s.highway, s.location,
         replace(a.operation_type, '(Toll', '') AS operation_type,
         a.fee_notification_date, a.commercial_operation_date, a.fee_rule,
         coalesce(TRY_CAST(nullif(regexp_extract(a.capital_cost, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS capital_cost,
         coalesce(TRY_CAST(nullif(regexp_extract(a.revenue, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS revenue,
         coalesce(TRY_CAST(nullif(regexp_extract(a.design_capacity, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS design_capacity,
         coalesce(TRY_CAST(nullif(regexp_extract(a.traffic, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS traffic,
         coalesce(TRY_CAST(nullif(regexp_extract(a.target_traffic, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0) AS target_traffic,
         a.operator, a.contact_phone, a.contact_name, a.loaded_at
  FROM toll_summary s JOIN plaza_attributes a ON s.plaza_id = a.plaza_id AND s.plaza_name = a.plaza_name
), typed AS (
  SELECT *, regexp_replace(regexp_replace(operation_type, '[0-9]+', 'Unknown', 'g'), '\s+', '', 'g') AS normalized_type FROM merged
)
SELECT normalized_type, count(*)::BIGINT AS row_count FROM typed GROUP BY normalized_type
