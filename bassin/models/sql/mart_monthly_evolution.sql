SELECT *,
       round((nb_offres_collectees / nullif(population_active, 0) * 1000)::DECIMAL(38, 11), 4)::DOUBLE
           AS offres_pour_1000_actifs,
       lag(nb_alloc) OVER (PARTITION BY code_departement ORDER BY annee_mois, nb_alloc, nb_od, nb_reprises)
           AS nb_alloc_mois_precedent,
       round((nb_alloc / nullif(nb_alloc_mois_precedent, 0) * 100 - 100)::DECIMAL(38, 10), 2)::DOUBLE
           AS evolution_alloc_pct
FROM (
    SELECT annee_mois, t.*, nb_alloc, nb_od, nb_reprises, taux_chomage_indemnise, population_active,
           sum(offers)::BIGINT AS nb_offres_collectees
    FROM dim_territory t
    JOIN unemployment_rate USING (code_departement)
    LEFT JOIN monthly_offers USING (code_departement, annee_mois)
    GROUP BY ALL
)
