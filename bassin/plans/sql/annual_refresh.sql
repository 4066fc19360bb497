WITH built (model, layer, row_count, total) AS (
    SELECT 'stg_population', 'STAGING', count(*), sum(obs_value_niveau) FROM stg_population
    UNION ALL
    SELECT 'unemployment_rate', 'INTERMEDIATE', count(*), sum(population_active) FROM unemployment_rate
    UNION ALL
    SELECT 'offers_enriched', 'INTERMEDIATE', count(*), sum(population_active) FROM offers_enriched
    UNION ALL
    SELECT 'dim_age_band', 'MARTS', count(*), sum(ordre_affichage) FROM dim_age_band
    UNION ALL
    SELECT 'mart_territory_snapshot', 'MARTS', count(*), sum(population_active) FROM mart_territory_snapshot
    UNION ALL
    SELECT 'mart_imbalance', 'MARTS', count(*), sum(population_active) FROM mart_imbalance
    UNION ALL
    SELECT 'mart_monthly_evolution', 'MARTS', count(*), sum(population_active) FROM mart_monthly_evolution
)
SELECT model, layer, row_count, count(*) FILTER (NOT passed)::INT AS failed_checks, total::DOUBLE AS control_total
FROM built JOIN quality_report USING (model)
GROUP BY ALL
