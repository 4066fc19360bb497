SELECT *, row_number() OVER () AS record_id
FROM collected_records
NATURAL JOIN (
    SELECT cycle_month, source_name, zone_code, max(run_date) AS run_date
    FROM cycle_months JOIN complete_runs ON date_trunc('month', run_date) <= cycle_month
    GROUP BY ALL
)
