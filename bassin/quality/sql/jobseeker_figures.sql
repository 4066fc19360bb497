SELECT date, champ, type_de_donnees, age_detaille, categorie,
       arg_max(nombre_de_demandeurs_d_emploi, record_id) AS people
FROM stg_jobseekers
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
