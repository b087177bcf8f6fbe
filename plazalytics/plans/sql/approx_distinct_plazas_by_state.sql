SELECT state, count(DISTINCT plaza_id)::DOUBLE AS plazas_estimate FROM toll_summary GROUP BY state
