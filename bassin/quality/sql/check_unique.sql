WITH keys (model, code, month) AS (
    SELECT 'dim_age_band', code_tranche_age, DATE 'epoch' FROM dim_age_band
    UNION ALL SELECT 'dim_territory', code_departement, DATE 'epoch' FROM dim_territory
    UNION ALL SELECT 'mart_territory_snapshot', code_departement, DATE 'epoch' FROM mart_territory_snapshot
    UNION ALL SELECT 'stg_benefits', code_departement, annee_mois FROM stg_benefits
    UNION ALL SELECT 'mart_imbalance', code_departement, annee_mois FROM mart_imbalance
    UNION ALL SELECT 'mart_monthly_evolution', code_departement, annee_mois FROM mart_monthly_evolution
),
counts AS (SELECT *, count(*) AS n FROM keys WHERE code IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT model, count(n) AS key_count, count(*) FILTER (n > 1) AS failures, sum(if(n > 1, n, 0))::BIGINT AS failing_rows
FROM unnest(['dim_age_band', 'dim_territory', 'mart_territory_snapshot',
             'stg_benefits', 'mart_imbalance', 'mart_monthly_evolution']) models (model)
LEFT JOIN counts USING (model)
GROUP BY model
