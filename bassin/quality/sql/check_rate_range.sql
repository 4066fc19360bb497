SELECT record_id, annee_mois, code_departement, nb_alloc, population_active, taux_chomage_indemnise
FROM unemployment_rate
WHERE taux_chomage_indemnise NOT BETWEEN 0 AND 50
