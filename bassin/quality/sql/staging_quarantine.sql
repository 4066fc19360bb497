WITH current_records AS (
    SELECT source_name, record_id, raw_data,
           CASE WHEN json_valid(raw_data) THEN if(json_type(raw_data) = 'OBJECT', raw_data, NULL) END AS doc
    FROM all_raw_records
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY source_name)
),
staged (source_name, record_id, typed) AS (
    SELECT 'benefits', record_id, to_json(s) FROM stg_benefits s
    UNION ALL SELECT 'offers', record_id, to_json(s) FROM stg_offers s
    UNION ALL SELECT 'jobseekers', record_id, to_json(s) FROM stg_jobseekers s
    UNION ALL SELECT 'population', record_id, to_json(s) FROM stg_population s
),
blanks AS (
    SELECT source_name, record_id, 'stg_' || source_name AS model, key AS column_name,
           CASE WHEN source_name <> 'population' THEN '$.' || key
                WHEN key = 'obs_value_niveau' THEN '$.measures.OBS_VALUE_NIVEAU.value'
                ELSE '$.dimensions.' || upper(key) END AS place
    FROM staged, json_each(typed)
    WHERE type = 'NULL'
),
faults (source_name, record_id, precedence, reason, column_name) AS (
    SELECT source_name, record_id, 1, 'not_object', NULL FROM current_records WHERE doc IS NULL
    UNION ALL
    SELECT source_name, record_id, 2, 'bad_value', column_name
    FROM blanks NATURAL JOIN current_records
    WHERE json_extract_string(doc, place) <> ''
    UNION ALL
    SELECT source_name, record_id, 3, 'missing_value', column_name FROM blanks NATURAL JOIN check_not_null
    UNION ALL
    SELECT model[5:], record_id, 4, 'unknown_value', column_name FROM refused_categories
)
SELECT DISTINCT ON (source_name, record_id) source_name, record_id, reason, column_name, raw_data
FROM faults NATURAL JOIN current_records
ORDER BY source_name, record_id, precedence, column_name
