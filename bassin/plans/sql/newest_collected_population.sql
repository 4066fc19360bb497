SELECT * FROM {{typed_population with population_raw=newest_collected_records}} WHERE source_name = 'population'
