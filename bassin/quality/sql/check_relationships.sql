SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_benefits' AS model, code_departement AS missing_code FROM stg_benefits
    UNION ALL SELECT 'stg_population', geo FROM stg_population
)
WHERE missing_code IS NOT NULL AND missing_code NOT IN (SELECT code_departement FROM dim_territory)
GROUP BY ALL
