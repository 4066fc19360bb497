WITH both_logs AS (SELECT * FROM resumed_responses),
resumed_records AS (SELECT * FROM {{collected_records with api_responses=both_logs}}),
answered_at_first AS (
    SELECT source_name, zone_code, run_date, query_year, page_ref, true AS is_early
    FROM service_attempts
    WHERE request_kind = 'page' AND answer IS NOT NULL AND (source_name = 'population' OR page_limit = 100)
    GROUP BY ALL
)
SELECT source_name, zone_code, run_date, query_year, page_ref, item_number, is_early IS NULL AS fetched_later,
       raw_data AS record_json, field_count, period_text, area_text, main_value
FROM (
    SELECT * REPLACE (if(source_name = 'benefits' AND json_type(raw_data) = 'OBJECT',
                         json_merge_patch(raw_data, '{"geo_departement": null, "geo_centre": null}')::TEXT,
                         raw_data) AS raw_data)
    FROM {{landed_headlines with landed_records=resumed_records}}
)
NATURAL LEFT JOIN answered_at_first,
LATERAL (SELECT if(json_type(raw_data) = 'OBJECT', len(json_keys(raw_data)), NULL)::INT AS field_count)
