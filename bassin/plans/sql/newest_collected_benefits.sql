SELECT * FROM {{typed_benefits with benefits_raw=newest_collected_records}} WHERE source_name = 'benefits'
