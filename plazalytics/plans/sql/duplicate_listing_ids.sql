SELECT plaza_id, count(*)::BIGINT AS row_count, count(DISTINCT plaza_name)::BIGINT AS name_count,
       count(DISTINCT state)::BIGINT AS state_count
FROM toll_summary GROUP BY plaza_id HAVING count(*) > 1
