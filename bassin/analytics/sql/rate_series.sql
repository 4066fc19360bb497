SELECT code_departement, annee_mois, arg_max(taux_chomage_indemnise, record_id) AS rate
FROM unemployment_rate
WHERE taux_chomage_indemnise IS NOT NULL
GROUP BY ALL
