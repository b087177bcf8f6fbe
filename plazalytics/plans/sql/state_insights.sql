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
),
per AS (SELECT state, normalized_type, count(*) AS n, sum(capital_cost) AS c, sum(revenue) AS r,
               sum(design_capacity) AS d, sum(traffic) AS t, sum(target_traffic) AS g FROM typed GROUP BY ALL),
types AS (SELECT DISTINCT normalized_type FROM typed WHERE normalized_type IS NOT NULL),
agg AS (SELECT state, sum(c)::BIGINT AS total_capital_cost, sum(r)::BIGINT AS total_revenue,
               sum(d)::BIGINT AS total_design_capacity, sum(t)::BIGINT AS total_traffic,
               sum(g)::BIGINT AS total_target_traffic, sum(n)::BIGINT AS plaza_count FROM per GROUP BY state),
filled AS (SELECT s.state, t.normalized_type, coalesce(p.n, 0)::BIGINT AS n
           FROM (SELECT DISTINCT state FROM typed) s CROSS JOIN types t
           LEFT JOIN per p ON p.state IS NOT DISTINCT FROM s.state AND p.normalized_type = t.normalized_type)
SELECT a.*, (SELECT map_from_entries(list({'k': f.normalized_type, 'v': f.n} ORDER BY f.normalized_type))
             FROM filled f WHERE f.state IS NOT DISTINCT FROM a.state) AS type_counts
FROM agg a ORDER BY plaza_count, state
