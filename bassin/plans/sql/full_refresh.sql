SELECT * FROM monthly_refresh
UNION ALL
SELECT * REPLACE (NULL::BIGINT AS control_total) FROM annual_refresh WHERE model IN ('stg_population', 'dim_age_band')
