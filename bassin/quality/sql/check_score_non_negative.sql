SELECT annee_mois, code_departement, nb_alloc, nb_offres, taux_chomage_indemnise, score_desequilibre
FROM mart_imbalance
WHERE score_desequilibre < 0
