WITH RECURSIVE made AS (
    SELECT source_name, zone_code, run_date, query_year, request_kind, page_ref, count(*) AS attempts,
           arg_max_null(http_status, response_id) AS last_status, arg_min(answer, response_id) AS answer
    FROM service_attempts
    WHERE source_name = 'population' OR page_limit IN (1, 100)
    GROUP BY ALL
),
followers AS (
    SELECT * EXCLUDE (answer),
           CASE WHEN request_kind = 'probe' AND json_type(answer, '$.total_count') IN ('BIGINT', 'UBIGINT')
                THEN range(0, json_extract(answer, '$.total_count')::BIGINT, 100)
                WHEN source_name = 'population' AND page_ref < 500
                     AND json_extract(answer, '$.paging.isLast')::TEXT = 'false'
                THEN [page_ref + 1] END AS next_refs
    FROM made
),
needed AS (
    SELECT DISTINCT source_name, zone_code, run_date, query_year,
           if(source_name = 'population', 'page', 'probe') AS request_kind,
           if(source_name = 'population', 1, 0) AS page_ref
    FROM service_attempts
    UNION ALL
    SELECT source_name, zone_code, run_date, query_year, 'page', unnest(next_refs)::INT
    FROM needed NATURAL JOIN followers
)
SELECT *, json_extract(answer, '$.observations[*]') AS observations, json_extract(answer, '$.results[*]') AS results,
       CASE WHEN source_name = 'population' THEN observations WHEN request_kind = 'page' THEN results END AS records
FROM needed NATURAL LEFT JOIN made
