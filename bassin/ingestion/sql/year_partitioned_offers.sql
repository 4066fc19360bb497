SELECT date, type_d_offre_d_emploi, count(*) AS row_count, count(DISTINCT code_departement) AS territories,
       sum(nombre_d_offres_d_emploi)::BIGINT AS offers
FROM stg_offers
WHERE year(date) = 2023 AND type_d_emploi <> 'Total'
GROUP BY ALL
