SELECT * EXCLUDE (lines),
       CASE WHEN NOT is_eligible THEN NULL
            WHEN json_valid(file_text)
            THEN if(json_type(file_text) = 'ARRAY',
                    list_transform(json_extract(file_text, '$[*]'), lambda record: coalesce(record::TEXT, 'null')),
                    [file_text])
            WHEN len(list_filter(lines, lambda line: NOT json_valid(line))) = 0 THEN lines END AS records,
       CASE WHEN NOT is_eligible THEN 'ignored' WHEN records IS NULL THEN 'rejected' ELSE 'loaded' END AS outcome
FROM (
    SELECT *,
           regexp_extract(file_path, '^raw/(benefits|offers|jobseekers|population)/current/', 1) AS source_name,
           source_name <> '' AND (file_path LIKE '%.json' OR file_path LIKE '%.json.gz') AS is_eligible,
           row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1 AS is_live,
           list_filter(string_split(file_text, chr(10)), lambda line: regexp_matches(line, '\S')) AS lines
    FROM landed_files
)
