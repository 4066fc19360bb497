SELECT *, published_total - detail_total AS difference,
       if(published_total IS NULL, 'no_total', if(detail_total IS NULL, 'no_detail', 'mismatch')) AS problem
FROM (
    SELECT date, code_departement, type_d_offre_d_emploi, qualification,
           sum(if(type_d_emploi = 'Total', nombre_d_offres_d_emploi, NULL))::BIGINT AS published_total,
           sum(if(type_d_emploi = 'Total', NULL, nombre_d_offres_d_emploi))::BIGINT AS detail_total
    FROM stg_offers
    WHERE date || code_departement || type_d_offre_d_emploi || type_d_emploi || qualification IS NOT NULL
    GROUP BY ALL
)
WHERE published_total IS DISTINCT FROM detail_total
