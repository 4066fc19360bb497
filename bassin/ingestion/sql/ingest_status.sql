WITH files AS (
    SELECT *, (SELECT min(delivered_at) FROM file_notices n WHERE n.file_id = f.file_id) AS noticed_at
    FROM parsed_files f
    WHERE is_eligible
)
SELECT source_name,
       count(noticed_at) FILTER (outcome = 'loaded') AS files_loaded,
       count(noticed_at) FILTER (outcome = 'rejected') AS files_rejected,
       count(file_id) - count(noticed_at) AS files_waiting,
       coalesce(sum(len(records)) FILTER (noticed_at IS NOT NULL), 0)::BIGINT AS records_loaded,
       max(noticed_at) FILTER (outcome = 'loaded') AS last_loaded_at,
       max(epoch_us(noticed_at) - epoch_us(landed_at)) FILTER (outcome = 'loaded') / 1e6 AS max_delay_seconds
FROM unnest(['benefits', 'offers', 'jobseekers', 'population']) sources (source_name)
LEFT JOIN files USING (source_name)
GROUP BY source_name
