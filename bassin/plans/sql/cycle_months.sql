SELECT cycle_month, lead(cycle_month) OVER (ORDER BY cycle_month) AS next_month
FROM (
    SELECT DISTINCT date_trunc('month', run_date)::DATE AS cycle_month
    FROM api_responses
    WHERE source_name IN ('benefits', 'offers', 'jobseekers', 'population')
)
