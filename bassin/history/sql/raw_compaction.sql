SELECT source_name, min(record_id) AS first_record_id, min(snapshot_date) AS first_snapshot,
       max(snapshot_date) AS last_snapshot, count(DISTINCT snapshot_date) AS snapshots, count(*) AS copies,
       last_snapshot = max(last_snapshot) OVER (PARTITION BY source_name) AS is_current
FROM all_raw_records
GROUP BY source_name, raw_data
