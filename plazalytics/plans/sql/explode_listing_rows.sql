WITH grids AS (
  SELECT payload_id, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.d') = 'VARCHAR'
              THEN json_extract_string(body, '$.d') END AS grid
  FROM listing_payloads WHERE length(body) > 0
),
trs AS (
  SELECT payload_id, fetched_at, l[i] AS tr, (i - 1)::INTEGER AS row_pos
  FROM (SELECT payload_id, fetched_at, regexp_extract_all(grid, '(?s)<tr>(.*?)</tr>', 1) AS l FROM grids WHERE grid IS NOT NULL),
       LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i)
),
cells AS (
  SELECT payload_id, fetched_at, row_pos, regexp_extract_all(tr, '(?s)<td>(.*?)</td>', 1) AS c FROM trs
),
rows AS (
  SELECT payload_id, fetched_at, row_pos, c[1] AS serial_no, c[2] AS state, c[3] AS highway, c[5] AS location,
         c[6] AS section, TRY_CAST(nullif(regexp_extract(c[4], '[0-9]+'), '') AS BIGINT) AS plaza_id,
         CASE WHEN regexp_matches(c[4], '(?s)> (.*?)<') THEN regexp_extract(c[4], '(?s)> (.*?)<', 1) END AS plaza_name,
         len(c) AS n
  FROM cells WHERE len(c) > 0
)
SELECT payload_id, row_pos, c AS cells, len(c)::INTEGER AS cell_count FROM cells
