SELECT DISTINCT ON (t.code_departement) t.*, annee_mois AS derniere_periode, population_active, nb_alloc, nb_indemnises,
       taux_chomage_indemnise, aj_moy, depense,
       (SELECT arg_max_null(offers, o.annee_mois) FROM monthly_offers o WHERE o.code_departement = t.code_departement)
           AS nb_offres_dernier_mois
FROM dim_territory t JOIN unemployment_rate USING (code_departement)
WHERE annee_mois IS NOT NULL
ORDER BY t.code_departement, annee_mois DESC, record_id DESC
