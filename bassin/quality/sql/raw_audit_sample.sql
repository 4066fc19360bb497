SELECT source_name, record_id, snapshot_date, source_file, raw_data,
       count(*) OVER (PARTITION BY source_name, snapshot_date, source_file) AS load_rows
FROM all_raw_records
QUALIFY row_number() OVER (PARTITION BY source_name, snapshot_date, source_file ORDER BY sha256(record_id::TEXT)) <= 10
