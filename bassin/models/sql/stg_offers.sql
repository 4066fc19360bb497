SELECT * EXCLUDE (snapshot_date, source_file, loaded_at, raw_data, period_text)
FROM typed_offers
WHERE snapshot_date = (SELECT max(snapshot_date) FROM offers_raw)
