SELECT record_id, annee_mois, b.code_departement, departement, region, nb_alloc, nb_indemnises, nb_od, nb_reprises,
       aj_moy, depense, duree_moy, population_active,
       round((nb_alloc / nullif(population_active, 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE AS taux_chomage_indemnise
FROM stg_benefits b
LEFT JOIN active_population p ON p.code_departement = b.code_departement AND p.annee = year(b.annee_mois)
