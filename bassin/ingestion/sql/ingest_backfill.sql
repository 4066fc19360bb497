SELECT file_id, source_name, file_path, outcome, coalesce(len(records), 0) AS records_loaded
FROM parsed_files
WHERE is_live AND is_eligible AND file_id NOT IN (SELECT file_id FROM file_notices)
