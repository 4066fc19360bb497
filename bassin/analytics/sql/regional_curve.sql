SELECT annee_mois, if(grouping(code_region) = 1, 'national', 'region') AS area_level, code_region,
       count(DISTINCT code_departement) AS territories,
       sum(nb_alloc)::BIGINT AS nb_alloc,
       sum(nb_offres_collectees)::BIGINT AS nb_offres_collectees,
       100 * sum(nb_alloc) FILTER (taux_chomage_indemnise IS NOT NULL)
           / nullif(sum(population_active) FILTER (taux_chomage_indemnise IS NOT NULL), 0) AS rate
FROM mart_monthly_evolution
WHERE annee_mois IS NOT NULL
GROUP BY annee_mois, ROLLUP (code_region)
