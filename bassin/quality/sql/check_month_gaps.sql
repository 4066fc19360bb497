SELECT later.code_departement, later.annee_mois, max(earlier.annee_mois) AS mois_precedent,
       (datediff('month', mois_precedent, later.annee_mois) - 1)::INT AS missing_months
FROM mart_monthly_evolution later
JOIN mart_monthly_evolution earlier
    ON earlier.code_departement = later.code_departement AND earlier.annee_mois < later.annee_mois
GROUP BY 1, 2
HAVING missing_months > 0
