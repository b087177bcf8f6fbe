SELECT 'toll_summary' AS table_name, true AS present, count(*)::BIGINT AS row_count, count(DISTINCT plaza_id)::BIGINT AS plaza_ids FROM toll_summary
UNION ALL SELECT 'plaza_attributes', true, count(*), count(DISTINCT plaza_id) FROM plaza_attributes
UNION ALL SELECT 'plaza_fees', true, count(*), count(DISTINCT plaza_id) FROM plaza_fees
