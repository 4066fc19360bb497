WITH RECURSIVE members AS (
    SELECT source_name, snapshot_date, record_id, NULL::TEXT AS field_path,
           CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS value
    FROM all_raw_records
    UNION ALL
    SELECT source_name, snapshot_date, record_id, concat_ws('.', field_path, unnest(json_keys(value))),
           unnest(json_extract(value, '$.*'))
    FROM members
    WHERE json_type(value) = 'OBJECT'
),
counts AS (
    SELECT source_name, snapshot_date, field_path,
           CASE coalesce(json_type(value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(DISTINCT record_id) AS record_count
    FROM members
    WHERE field_path IS NOT NULL AND json_type(value) IS DISTINCT FROM 'OBJECT'
    GROUP BY ALL
)
SELECT *, snapshot_date = min(snapshot_date) OVER (PARTITION BY source_name, field_path, json_type) AS is_new
FROM counts
