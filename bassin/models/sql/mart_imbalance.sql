SELECT *,
       round((nb_alloc / nullif(nb_offres, 0))::DECIMAL(38, 10), 2)::DOUBLE AS ratio_demandeurs_offres,
       round((nb_alloc / nullif(nb_offres, 0) * (1 + taux_chomage_indemnise / 100))::DECIMAL(38, 10), 4)::DOUBLE
           AS score_desequilibre
FROM (
    SELECT annee_mois, t.*, nb_alloc, sum(offers)::BIGINT AS nb_offres, taux_chomage_indemnise, population_active
    FROM dim_territory t
    JOIN unemployment_rate USING (code_departement)
    LEFT JOIN monthly_offers USING (code_departement, annee_mois)
    GROUP BY ALL
)
