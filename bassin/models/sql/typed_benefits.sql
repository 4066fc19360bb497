SELECT * EXCLUDE (doc),
       {{text annee_mois}} AS period_text,
       {{decimal aj_moy}} AS aj_moy,
       {{month annee_mois}} AS annee_mois,
       {{text code_departement}} AS code_departement,
       {{text departement}} AS departement,
       {{decimal depense}} AS depense,
       {{whole duree_moy}} AS duree_moy,
       {{whole fdd}} AS fdd,
       {{decimal montant_indemnisation_net_tous}} AS montant_indemnisation_net_tous,
       {{decimal montant_indemnisation_net_travaille}} AS montant_indemnisation_net_travaille,
       {{decimal montant_indemnisation_net_travaille_pas}} AS montant_indemnisation_net_travaille_pas,
       {{whole nb_alloc}} AS nb_alloc,
       {{whole nb_indemnises}} AS nb_indemnises,
       {{whole nb_indemnises_aref}} AS nb_indemnises_aref,
       {{whole nb_indemnises_asp}} AS nb_indemnises_asp,
       {{whole nb_od}} AS nb_od,
       {{whole nb_od_ini}} AS nb_od_ini,
       {{whole nb_reprises}} AS nb_reprises,
       {{decimal part_travail}} AS part_travail,
       {{decimal part_travail_ind}} AS part_travail_ind,
       {{text region}} AS region
FROM (SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data END AS doc FROM benefits_raw)
