WITH built (model, layer, row_count, total) AS (
    SELECT 'stg_benefits', 'STAGING', count(*), sum(nb_alloc) FROM stg_benefits
    UNION ALL
    SELECT 'stg_offers', 'STAGING', count(*), sum(nombre_d_offres_d_emploi) FROM stg_offers
    UNION ALL
    SELECT 'stg_jobseekers', 'STAGING', count(*), sum(nombre_de_demandeurs_d_emploi) FROM stg_jobseekers
    UNION ALL
    SELECT 'unemployment_rate', 'INTERMEDIATE', count(*), sum(nb_alloc) FROM unemployment_rate
    UNION ALL
    SELECT 'offers_enriched', 'INTERMEDIATE', count(*), sum(nb_offres_collectees) FROM offers_enriched
    UNION ALL
    SELECT 'dim_territory', 'MARTS', count(*), NULL FROM dim_territory
    UNION ALL
    SELECT 'mart_territory_snapshot', 'MARTS', count(*), sum(nb_alloc) FROM mart_territory_snapshot
    UNION ALL
    SELECT 'mart_imbalance', 'MARTS', count(*), sum(nb_alloc) FROM mart_imbalance
    UNION ALL
    SELECT 'mart_monthly_evolution', 'MARTS', count(*), sum(nb_alloc) FROM mart_monthly_evolution
)
SELECT model, layer, row_count, count(*) FILTER (NOT passed)::INT AS failed_checks, total::BIGINT AS control_total
FROM built JOIN quality_report USING (model)
GROUP BY ALL
