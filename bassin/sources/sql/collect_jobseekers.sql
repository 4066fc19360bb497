SELECT zone_code, run_date, query_year, page_ref AS page_offset, item_number, raw_data AS record_json,
       date, categorie, age_detaille, nombre_de_demandeurs_d_emploi
FROM {{typed_jobseekers with jobseekers_raw=collected_records}}
WHERE source_name = 'jobseekers'
