WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS month
  FROM plaza_attributes),
latest AS (
  SELECT * FROM months JOIN plaza_attributes ON loaded_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (
    PARTITION BY month, plaza_id
    ORDER BY loaded_at DESC, plaza_name DESC NULLS LAST, operation_type DESC NULLS LAST,
      fee_notification_date DESC NULLS LAST, commercial_operation_date DESC NULLS LAST, fee_rule DESC NULLS LAST,
      capital_cost DESC NULLS LAST, revenue DESC NULLS LAST, concession_period DESC NULLS LAST,
      design_capacity DESC NULLS LAST, traffic DESC NULLS LAST, target_traffic DESC NULLS LAST,
      operator DESC NULLS LAST, contact_phone DESC NULLS LAST, contact_name DESC NULLS LAST) = 1)
SELECT CAST(month AS DATE) AS month, state, count(*) AS plaza_count,
       CAST(sum(coalesce(TRY_CAST(nullif(regexp_extract(capital_cost, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0)) AS BIGINT) AS total_capital_cost,
       CAST(sum(coalesce(TRY_CAST(nullif(regexp_extract(revenue, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0)) AS BIGINT) AS total_revenue,
       CAST(sum(coalesce(TRY_CAST(nullif(regexp_extract(design_capacity, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0)) AS BIGINT) AS total_design_capacity,
       CAST(sum(coalesce(TRY_CAST(nullif(regexp_extract(traffic, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0)) AS BIGINT) AS total_traffic,
       CAST(sum(coalesce(TRY_CAST(nullif(regexp_extract(target_traffic, '^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$', 1), '') AS INTEGER), 0)) AS BIGINT) AS total_target_traffic
FROM (SELECT DISTINCT * FROM toll_summary) JOIN latest USING (plaza_id, plaza_name)
GROUP BY ALL
