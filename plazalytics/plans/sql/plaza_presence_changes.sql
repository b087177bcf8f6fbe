WITH p AS (SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS run_date, plaza_id FROM plaza_attributes),
     r AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM p))
SELECT r.run_date, r.prev AS previous_run_date, p.plaza_id, 'added' AS change
FROM r JOIN p ON p.run_date = r.run_date
WHERE r.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p q WHERE q.run_date = r.prev AND q.plaza_id = p.plaza_id)
UNION ALL
SELECT r.run_date, r.prev, p.plaza_id, 'removed'
FROM r JOIN p ON p.run_date = r.prev
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.run_date = r.run_date AND q.plaza_id = p.plaza_id)
