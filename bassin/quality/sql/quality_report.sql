WITH lists (model, column_name) AS (
    VALUES ('stg_jobseekers', 'categorie'), ('stg_offers', 'type_d_offre_d_emploi'), ('stg_offers', 'type_d_emploi'),
           ('stg_population', 'age'), ('stg_population', 'sex')
),
results (model, check_name, column_name, failures) AS (
    SELECT model, 'not_null', column_name, failures FROM check_not_null
    UNION ALL
    SELECT model, 'accepted_values', column_name, count(value_field)
    FROM lists LEFT JOIN check_accepted_values USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT model, 'unique', if(model = 'dim_age_band', 'code_tranche_age', 'code_departement'), failures
    FROM check_unique
    WHERE model IN ('dim_age_band', 'dim_territory', 'mart_territory_snapshot')
    UNION ALL SELECT 'unemployment_rate', 'rate_range', 'taux_chomage_indemnise', count(*) FROM check_rate_range
    UNION ALL SELECT 'mart_imbalance', 'non_negative', 'score_desequilibre', count(*) FROM check_score_non_negative
    UNION ALL SELECT 'mart_monthly_evolution', 'month_gaps', 'annee_mois', count(*) FROM check_month_gaps
    UNION ALL
    SELECT 'mart_territory_snapshot', 'coverage', 'code_departement', if(passed, 0, 1) FROM check_territory_coverage
)
SELECT *, failures = 0 AS passed FROM results
