SELECT * FROM {{typed_offers with offers_raw=newest_collected_records}} WHERE source_name = 'offers'
