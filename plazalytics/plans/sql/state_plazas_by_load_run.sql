WITH r AS (SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS run_date, plaza_id FROM plaza_attributes),
     s AS (SELECT DISTINCT plaza_id, state FROM toll_summary)
SELECT r.run_date, s.state, count(DISTINCT r.plaza_id)::BIGINT AS plazas
FROM r LEFT JOIN s ON r.plaza_id = s.plaza_id GROUP BY r.run_date, s.state
