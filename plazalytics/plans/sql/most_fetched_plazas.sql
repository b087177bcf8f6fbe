WITH p AS (SELECT DISTINCT page_id, url FROM plaza_pages),
q AS (SELECT page_id, regexp_extract(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(?:^|&)TollPlazaID=([^&]*)', 1) AS v,
             regexp_matches(url, '^[^?#]*\?([^#]*&)?TollPlazaID=') AS has_param FROM p),
ids AS (SELECT page_id, CASE WHEN has_param AND regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS plaza_id FROM q),
c AS (SELECT plaza_id, count(*)::BIGINT AS fetches FROM ids WHERE plaza_id IS NOT NULL GROUP BY plaza_id)
SELECT plaza_id, fetches, rank FROM (SELECT *, (rank() OVER (ORDER BY fetches DESC))::INTEGER AS rank FROM c) WHERE rank <= 20
