SELECT file_id, source_name, count(*) AS line_count,
       sum(len(json_keys(raw_data)))::BIGINT AS field_count,
       sum(len(list_filter(json_type(raw_data, '$.*'), lambda kind: kind = 'NULL')))::BIGINT AS null_count
FROM landed_records
WHERE is_live
GROUP BY ALL
