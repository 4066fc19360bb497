SELECT file_path, source_name, file_id, landed_at, strlen(file_text) AS size_bytes, md5(file_text) AS text_md5,
       count(*) OVER (PARTITION BY file_path) AS versions, is_eligible
FROM parsed_files
WHERE source_name <> ''
QUALIFY is_live
