SELECT snapshot_date, date, code_departement, type_d_offre_d_emploi, type_d_emploi, qualification,
       arg_max_null(nombre_d_offres_d_emploi, record_id) AS value
FROM typed_offers
WHERE date || code_departement || type_d_offre_d_emploi || type_d_emploi || qualification IS NOT NULL
GROUP BY ALL
