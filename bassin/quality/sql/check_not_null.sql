SELECT model, column_name, row_count, row_count - filled AS failures
FROM (
    SELECT 'stg_benefits' AS model, count(*) AS row_count,
           count(COLUMNS('^(annee_mois|code_departement|departement|region|nb_alloc|nb_indemnises)$'))
    FROM stg_benefits
    UNION ALL BY NAME
    SELECT 'stg_jobseekers' AS model, count(*) AS row_count,
           count(COLUMNS('^(date|age_detaille|categorie|nombre_de_demandeurs_d_emploi)$'))
    FROM stg_jobseekers
    UNION ALL BY NAME
    SELECT 'stg_offers' AS model, count(*) AS row_count,
           count(COLUMNS('^(date|code_departement|departement|nombre_d_offres_d_emploi|type_d_offre_d_emploi)$'))
    FROM stg_offers
    UNION ALL BY NAME
    SELECT 'stg_population' AS model, count(*) AS row_count,
           count(COLUMNS('^(time_period|geo|age|sex|rp_measure|obs_value_niveau)$'))
    FROM stg_population
    UNION ALL BY NAME
    SELECT 'unemployment_rate' AS model, count(*) AS row_count,
           count(COLUMNS('^(annee_mois|code_departement)$'))
    FROM unemployment_rate
    UNION ALL BY NAME
    SELECT 'mart_imbalance' AS model, count(*) AS row_count,
           count(COLUMNS('^(annee_mois|code_departement)$'))
    FROM mart_imbalance
    UNION ALL BY NAME
    SELECT 'mart_monthly_evolution' AS model, count(*) AS row_count,
           count(COLUMNS('^(annee_mois|code_departement)$'))
    FROM mart_monthly_evolution
    UNION ALL BY NAME
    SELECT 'offers_enriched' AS model, count(*) AS row_count,
           count(COLUMNS('^(date|code_departement|nb_offres_collectees)$'))
    FROM offers_enriched
    UNION ALL BY NAME
    SELECT 'dim_age_band' AS model, count(*) AS row_count,
           count(COLUMNS('^(code_tranche_age|libelle_tranche_age)$'))
    FROM dim_age_band
    UNION ALL BY NAME
    SELECT 'dim_territory' AS model, count(*) AS row_count,
           count(COLUMNS('^(code_departement|departement|region)$'))
    FROM dim_territory
    UNION ALL BY NAME
    SELECT 'mart_territory_snapshot' AS model, count(*) AS row_count,
           count(COLUMNS('^(code_departement)$'))
    FROM mart_territory_snapshot
)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (model, row_count))))
