SELECT file_path, item_number, source_name, period_text, area_text, main_value
FROM landed_headlines
WHERE is_live AND file_path LIKE '%.json'
QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY file_path, item_number) <= 10
