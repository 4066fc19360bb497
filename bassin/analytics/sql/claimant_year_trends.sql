SELECT now.*,
       max(past.nb_alloc) FILTER (datediff('month', past.annee_mois, now.annee_mois) = 12) AS nb_alloc_year_before,
       100 * (now.nb_alloc - nb_alloc_year_before) / nullif(nb_alloc_year_before, 0) AS year_change_pct,
       count(*) FILTER (datediff('month', past.annee_mois, now.annee_mois) BETWEEN 0 AND 11)::INT AS months_in_mean,
       avg(past.nb_alloc) FILTER (datediff('month', past.annee_mois, now.annee_mois) BETWEEN 0 AND 11) AS mean_12_months
FROM claimant_series now JOIN claimant_series past USING (code_departement)
GROUP BY 1, 2, 3
