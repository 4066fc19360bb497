SELECT zone_code, run_date, query_year, page_ref AS page_offset, item_number,
       if(json_type(raw_data) = 'OBJECT',
          json_merge_patch(raw_data, '{"geo_departement": null, "geo_centre": null}')::TEXT, raw_data) AS record_json,
       if(json_type(raw_data) = 'OBJECT', len(json_keys(record_json)), NULL)::INT AS field_count,
       annee_mois, code_departement, nb_alloc
FROM {{typed_benefits with benefits_raw=collected_records}}
WHERE source_name = 'benefits'
