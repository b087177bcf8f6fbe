SELECT 'toll_summary' AS table_name, (SELECT count(*) FROM toll_summary) = 0 AS is_empty
UNION ALL SELECT 'plaza_attributes', (SELECT count(*) FROM plaza_attributes) = 0
UNION ALL SELECT 'plaza_fees', (SELECT count(*) FROM plaza_fees) = 0
