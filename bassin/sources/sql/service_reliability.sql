WITH attempts AS (
    SELECT *,
           coalesce(CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok,
           (zone_code, query_year, page_limit, page_offset, page_number)::TEXT AS request
    FROM api_responses
)
SELECT source_name, run_date, count(DISTINCT request) AS requests,
       count(DISTINCT request) FILTER (ok AND attempt = 1) AS answered_at_once,
       count(DISTINCT request) FILTER (ok) - answered_at_once AS answered_on_retry,
       requests - count(DISTINCT request) FILTER (ok) AS unanswered,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT ok) AS unreadable_bodies
FROM attempts
GROUP BY source_name, run_date
