WITH d AS (
  SELECT * FROM plaza_attributes
  QUALIFY row_number() OVER (PARTITION BY plaza_id, loaded_at ORDER BY plaza_name DESC NULLS LAST, operation_type DESC NULLS LAST,
    fee_notification_date DESC NULLS LAST, commercial_operation_date DESC NULLS LAST, fee_rule DESC NULLS LAST,
    capital_cost DESC NULLS LAST, revenue DESC NULLS LAST, concession_period DESC NULLS LAST, design_capacity DESC NULLS LAST,
    traffic DESC NULLS LAST, target_traffic DESC NULLS LAST, operator DESC NULLS LAST, contact_phone DESC NULLS LAST,
    contact_name DESC NULLS LAST) = 1
),
o AS (
  SELECT *, row_number() OVER w AS rn,
    lag(operation_type) OVER w AS p_operation_type, lag(operator) OVER w AS p_operator,
    lag(capital_cost) OVER w AS p_capital_cost, lag(design_capacity) OVER w AS p_design_capacity,
    lag(concession_period) OVER w AS p_concession_period, lag(contact_name) OVER w AS p_contact_name,
    lag(contact_phone) OVER w AS p_contact_phone
  FROM d
  WINDOW w AS (PARTITION BY plaza_id ORDER BY loaded_at)
),
u AS (
  SELECT plaza_id, loaded_at, 'operation_type' AS column_name, p_operation_type AS old_value, operation_type AS new_value FROM o WHERE rn > 1 AND p_operation_type IS DISTINCT FROM operation_type
  UNION ALL SELECT plaza_id, loaded_at, 'operator', p_operator, operator FROM o WHERE rn > 1 AND p_operator IS DISTINCT FROM operator
  UNION ALL SELECT plaza_id, loaded_at, 'capital_cost', p_capital_cost, capital_cost FROM o WHERE rn > 1 AND p_capital_cost IS DISTINCT FROM capital_cost
  UNION ALL SELECT plaza_id, loaded_at, 'design_capacity', p_design_capacity, design_capacity FROM o WHERE rn > 1 AND p_design_capacity IS DISTINCT FROM design_capacity
  UNION ALL SELECT plaza_id, loaded_at, 'concession_period', p_concession_period, concession_period FROM o WHERE rn > 1 AND p_concession_period IS DISTINCT FROM concession_period
  UNION ALL SELECT plaza_id, loaded_at, 'contact_name', p_contact_name, contact_name FROM o WHERE rn > 1 AND p_contact_name IS DISTINCT FROM contact_name
  UNION ALL SELECT plaza_id, loaded_at, 'contact_phone', p_contact_phone, contact_phone FROM o WHERE rn > 1 AND p_contact_phone IS DISTINCT FROM contact_phone
)
SELECT * FROM u
