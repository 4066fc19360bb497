SELECT * EXCLUDE (is_later) REPLACE (row_number() OVER (ORDER BY is_later, response_id) AS response_id)
FROM (
    SELECT *, false AS is_later FROM api_responses
    UNION ALL BY NAME
    SELECT *, true AS is_later FROM api_later_responses
)
SEMI JOIN collection_resume_plan USING (source_name, zone_code, run_date)
