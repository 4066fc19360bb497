SELECT source_name, zone_code, run_date, query_year, page_ref, generate_subscripts(records, 1)::INT AS item_number,
       unnest(list_transform(records, lambda record: coalesce(record::TEXT, 'null'))) AS raw_data
FROM needed_requests NATURAL JOIN complete_runs
