SELECT *, row_number() OVER () AS record_id
FROM collected_records
NATURAL JOIN (SELECT source_name, zone_code, max(run_date) AS run_date FROM complete_runs GROUP BY ALL)
