SELECT file_id, count(*) AS deliveries, count(DISTINCT message_id) AS messages, min(delivered_at) AS first_delivered_at,
       coalesce(any_value(outcome), 'missing') AS outcome, coalesce(any_value(len(records)), 0) AS records_loaded
FROM file_notices LEFT JOIN parsed_files USING (file_id)
GROUP BY file_id
