SELECT annee, ['territory', 'region', 'national'][1 + grouping(code_region) + grouping(code_departement)] AS area_level,
       code_region, code_departement, sum(depense) AS spending, sum(nb_indemnises)::BIGINT AS paid_months,
       spending / nullif(paid_months, 0) AS spending_per_paid_month,
       sum(aj_moy * nb_indemnises) / nullif(paid_months, 0) AS daily_allowance
FROM (
    SELECT *, year(annee_mois)::INT AS annee
    FROM stg_benefits
    WHERE annee_mois IS NOT NULL AND depense + aj_moy + nb_indemnises IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY code_departement, annee_mois)
)
JOIN dim_territory USING (code_departement)
GROUP BY annee, ROLLUP (code_region, code_departement)
