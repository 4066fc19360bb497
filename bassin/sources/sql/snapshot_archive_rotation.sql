WITH runs AS (
    SELECT *, lead(run_date) OVER (PARTITION BY source_name, zone_code ORDER BY run_date) AS archived_on
    FROM (SELECT DISTINCT source_name, zone_code, run_date FROM api_responses)
    WHERE source_name IN ('benefits', 'offers', 'jobseekers', 'population')
)
SELECT format('raw/{0}/{1}/{0}_{2}{3}.json', source_name, if(archived_on IS NULL, 'current', 'archive'), zone_code,
              coalesce(if(source_name = 'population', strftime(archived_on, '_%Y'), strftime(archived_on, '_%Y%m')),
                       '')) AS snapshot_path,
       source_name, zone_code, run_date AS collected_on, coalesce(records, 0) AS record_count
FROM runs
NATURAL JOIN complete_runs
NATURAL LEFT JOIN (SELECT source_name, zone_code, run_date, count(*) AS records FROM collected_records GROUP BY ALL)
QUALIFY run_date = max(run_date) OVER (PARTITION BY snapshot_path)
