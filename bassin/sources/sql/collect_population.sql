SELECT zone_code, run_date, query_year, page_ref AS page_number, item_number, raw_data AS record_json,
       geo, age, sex, obs_value_niveau
FROM {{typed_population with population_raw=collected_records}}
WHERE source_name = 'population'
