SELECT code_departement, date AS annee_mois, sum(nb_offres_collectees)::BIGINT AS offers
FROM offers_enriched
WHERE date IS NOT NULL
GROUP BY ALL
