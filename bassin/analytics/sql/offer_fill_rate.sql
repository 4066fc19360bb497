SELECT code_departement, year(date)::INT AS annee, type_d_emploi,
       sum(nombre_d_offres_d_emploi) FILTER (type_d_offre_d_emploi = 'Offres d''emploi collectées')::BIGINT
           AS collected,
       sum(nombre_d_offres_d_emploi) FILTER (type_d_offre_d_emploi = 'Offres d''emploi satisfaites')::BIGINT AS filled,
       filled / nullif(collected, 0) AS fill_rate
FROM stg_offers
WHERE code_departement IS NOT NULL AND date IS NOT NULL AND type_d_emploi <> 'Total'
GROUP BY 1, 2, 3
HAVING coalesce(collected, filled) IS NOT NULL
