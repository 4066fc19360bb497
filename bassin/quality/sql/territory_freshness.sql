WITH benefits AS (SELECT code_departement, max(annee_mois) AS last_benefits FROM stg_benefits GROUP BY ALL),
offers AS (SELECT code_departement, max(date) AS last_offers FROM stg_offers GROUP BY ALL),
census AS (
    SELECT code_departement, max(annee) AS last_census FROM active_population WHERE population_active > 0 GROUP BY ALL
)
SELECT code_departement, last_benefits, last_offers,
       datediff('month', last_benefits, (SELECT max(annee_mois) FROM stg_benefits))::INT AS benefits_lag,
       datediff('month', last_offers, (SELECT max(date) FROM stg_offers))::INT AS offers_lag,
       last_census,
       coalesce(last_benefits = last_offers AND last_census >= year(last_benefits), false) AS is_aligned
FROM benefits FULL JOIN offers USING (code_departement) LEFT JOIN census USING (code_departement)
WHERE code_departement IS NOT NULL AND (last_benefits IS NOT NULL OR last_offers IS NOT NULL)
