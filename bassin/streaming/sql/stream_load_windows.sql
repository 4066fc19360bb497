SELECT source_name, date_trunc('hour', loaded_at) AS window_start, count(*) AS record_count,
       count(DISTINCT source_file) AS file_count,
       count(*) FILTER (json_type(CASE WHEN json_valid(raw_data) THEN raw_data ELSE '0' END) <> 'OBJECT') AS unreadable,
       count(*) FILTER (
           loaded_at >= if(source_name = 'population', snapshot_date + 1 + TIME '02:00', snapshot_date + TIME '03:00')
       ) AS missed_build
FROM all_raw_records
GROUP BY ALL
