SELECT code_departement, datediff('month', now.annee_mois, later.annee_mois)::INT AS lag_months, count(*) AS pairs,
       if(count(DISTINCT now.nb_offres) > 1 AND count(DISTINCT later.nb_alloc) > 1,
          corr(now.nb_offres, later.nb_alloc), NULL) AS correlation
FROM territory_month_panel now JOIN territory_month_panel later USING (code_departement)
WHERE now.nb_offres IS NOT NULL AND lag_months BETWEEN 0 AND 6
GROUP BY 1, 2
HAVING pairs >= 12
