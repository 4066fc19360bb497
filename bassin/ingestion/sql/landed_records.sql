SELECT file_id, file_path, landed_at, source_name, is_live,
       generate_subscripts(records, 1)::INT AS item_number, unnest(records) AS raw_data
FROM parsed_files
