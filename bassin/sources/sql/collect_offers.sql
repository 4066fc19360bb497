SELECT zone_code, run_date, query_year, page_ref AS page_offset, item_number, raw_data AS record_json,
       date, code_departement, nombre_d_offres_d_emploi
FROM {{typed_offers with offers_raw=collected_records}}
WHERE source_name = 'offers'
