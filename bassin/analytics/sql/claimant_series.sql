SELECT code_departement, annee_mois, arg_max(nb_alloc, record_id) AS nb_alloc
FROM stg_benefits
WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL AND nb_alloc IS NOT NULL
GROUP BY 1, 2
