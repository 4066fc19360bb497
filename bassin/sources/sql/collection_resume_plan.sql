SELECT source_name, zone_code, run_date, query_year, request_kind, page_ref,
       coalesce(attempts, 0) AS attempts, last_status
FROM needed_requests
WHERE answer IS NULL
