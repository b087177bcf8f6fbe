WITH p AS (SELECT DISTINCT page_id, fetched_at, status_code, url, html IS NOT NULL AND length(html) > 0 AS has_html FROM plaza_pages),
q AS (SELECT *, regexp_extract(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(?:^|&)TollPlazaID=([^&]*)', 1) AS v FROM p)
SELECT page_id, fetched_at, status_code,
       CASE WHEN regexp_matches(url, '^[^?#]*\?([^#]*&)?TollPlazaID=') AND regexp_full_match(v, '[0-9]+')
            THEN TRY_CAST(v AS BIGINT) END AS plaza_id,
       has_html
FROM q
