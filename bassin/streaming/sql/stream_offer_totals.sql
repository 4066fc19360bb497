SELECT snapshot_date, code_departement, date, count(*) AS record_count,
       sum(nombre_d_offres_d_emploi)::BIGINT AS nb_offres
FROM (SELECT DISTINCT ON (snapshot_date, raw_data) * FROM {{collected_offer_details with stg_offers=typed_offers}})
WHERE code_departement IS NOT NULL AND date IS NOT NULL AND nombre_d_offres_d_emploi IS NOT NULL
GROUP BY ALL
