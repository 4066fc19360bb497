SELECT source_name, zone_code, run_date, query_year,
       max(if(json_type(answer, '$.total_count') IN ('BIGINT', 'UBIGINT'), (answer ->> 'total_count')::BIGINT, 0))
           FILTER (request_kind = 'probe' AND answer IS NOT NULL) AS announced,
       count(*) FILTER (request_kind = 'page') AS pages_needed,
       count(answer) FILTER (request_kind = 'page') AS pages_answered,
       coalesce(sum(len(records)), 0)::BIGINT AS received,
       CASE WHEN bool_or(answer IS NULL) THEN 'failed'
            WHEN source_name = 'population' AND max(page_ref) = 500 THEN 'capped'
            WHEN received < announced THEN 'short'
            WHEN received > announced THEN 'over'
            ELSE 'complete' END AS status
FROM needed_requests
GROUP BY 1, 2, 3, 4
