SELECT record_id, b.code_departement, annee_mois, nb_alloc, annee AS census_year, population_active,
       nb_alloc / population_active * 100 AS rate
FROM stg_benefits b
ASOF LEFT JOIN (SELECT * FROM active_population WHERE population_active > 0) p
    ON p.code_departement = b.code_departement AND p.annee <= year(annee_mois)
WHERE b.code_departement IS NOT NULL AND annee_mois IS NOT NULL
