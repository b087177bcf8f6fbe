WITH s AS (SELECT plaza_id, plaza_name, count(*) AS row_count FROM toll_summary GROUP BY ALL),
     a AS (SELECT plaza_id, plaza_name, count(*) AS row_count FROM plaza_attributes GROUP BY ALL)
SELECT 'summary' AS side, s.plaza_id, s.plaza_name, s.row_count::BIGINT AS row_count,
       CASE WHEN s.plaza_id IN (SELECT plaza_id FROM plaza_attributes) THEN 'name_differs' ELSE 'no_id' END AS reason
FROM s WHERE NOT EXISTS (SELECT 1 FROM plaza_attributes x WHERE x.plaza_id = s.plaza_id AND x.plaza_name = s.plaza_name)
UNION ALL
SELECT 'attributes', a.plaza_id, a.plaza_name, a.row_count::BIGINT,
       CASE WHEN a.plaza_id IN (SELECT plaza_id FROM toll_summary) THEN 'name_differs' ELSE 'no_id' END
FROM a WHERE NOT EXISTS (SELECT 1 FROM toll_summary x WHERE x.plaza_id = a.plaza_id AND x.plaza_name = a.plaza_name)
