SELECT * EXCLUDE (doc),
       {{text date}} AS period_text,
       {{text age_detaille}} AS age_detaille,
       {{text categorie}} AS categorie,
       {{text champ}} AS champ,
       {{month date}} AS date,
       {{whole nombre_de_demandeurs_d_emploi}} AS nombre_de_demandeurs_d_emploi,
       {{text type_de_donnees}} AS type_de_donnees
FROM (SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data END AS doc FROM jobseekers_raw)
