SELECT date, code_departement, type_d_offre_d_emploi, type_d_emploi, qualification,
       count(*) AS copies,
       count(DISTINCT nombre_d_offres_d_emploi) AS distinct_values,
       coalesce(list_sum(list(nombre_d_offres_d_emploi ORDER BY record_id DESC)[2:]), 0)::BIGINT AS excess_offers
FROM stg_offers
WHERE date || code_departement || type_d_offre_d_emploi || type_d_emploi || qualification IS NOT NULL
GROUP BY ALL
HAVING copies > 1
