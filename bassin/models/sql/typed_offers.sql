SELECT * EXCLUDE (doc),
       {{text date}} AS period_text,
       {{text code_departement}} AS code_departement,
       {{text code_region}} AS code_region,
       {{month date}} AS date,
       {{text departement}} AS departement,
       {{whole nombre_d_offres_d_emploi}} AS nombre_d_offres_d_emploi,
       {{text qualification}} AS qualification,
       {{text region}} AS region,
       {{text type_d_emploi}} AS type_d_emploi,
       {{text type_d_offre_d_emploi}} AS type_d_offre_d_emploi,
       {{text type_de_donnees}} AS type_de_donnees
FROM (SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data END AS doc FROM offers_raw)
