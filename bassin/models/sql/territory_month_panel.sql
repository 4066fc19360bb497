SELECT DISTINCT ON (code_departement, annee_mois) code_departement, annee_mois, code_region, nb_alloc, nb_indemnises,
       nb_od, nb_reprises, aj_moy, depense, population_active, taux_chomage_indemnise, offers AS nb_offres
FROM unemployment_rate
LEFT JOIN dim_territory USING (code_departement)
LEFT JOIN monthly_offers USING (code_departement, annee_mois)
WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL AND nb_alloc IS NOT NULL
ORDER BY code_departement, annee_mois, record_id DESC
