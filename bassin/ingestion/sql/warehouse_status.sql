WITH versions AS (
    SELECT *,
           (SELECT min(greatest(delivered_at, landed_at)) FROM file_notices n WHERE n.file_id = f.file_id) AS handled_at
    FROM parsed_files f
    WHERE is_eligible
),
days AS (
    SELECT DISTINCT unnest([landed_at::DATE, handled_at::DATE]) AS status_date FROM versions
),
states AS (
    SELECT *, coalesce(handled_at::DATE <= status_date, false) AS is_handled,
           is_handled AND outcome = 'loaded' AS is_loaded,
           NOT is_handled AND landed_at::DATE <= status_date AS is_waiting
    FROM days
    CROSS JOIN unnest(['benefits', 'offers', 'jobseekers', 'population']) sources (source_name)
    LEFT JOIN versions USING (source_name)
    WHERE status_date IS NOT NULL
)
SELECT status_date, source_name,
       count(*) FILTER (is_loaded) AS files_loaded,
       count(*) FILTER (is_handled AND outcome = 'rejected') AS files_rejected,
       coalesce(sum(len(records)) FILTER (is_loaded), 0)::BIGINT AS records_loaded,
       count(*) FILTER (is_waiting) AS files_waiting,
       min(landed_at) FILTER (is_waiting) AS oldest_waiting_at,
       max(handled_at) FILTER (is_loaded) AS last_loaded_at,
       last(file_path ORDER BY handled_at, file_id) FILTER (is_loaded) AS last_loaded_path
FROM states
GROUP BY ALL
