WITH a AS (SELECT DISTINCT plaza_id, loaded_at FROM plaza_attributes),
     f AS (SELECT DISTINCT plaza_id, loaded_at FROM plaza_fees)
SELECT plaza_id, loaded_at, 'plaza_fees' AS missing_in FROM (SELECT * FROM a EXCEPT SELECT * FROM f)
UNION ALL
SELECT plaza_id, loaded_at, 'plaza_attributes' FROM (SELECT * FROM f EXCEPT SELECT * FROM a)
