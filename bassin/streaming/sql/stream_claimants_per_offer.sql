WITH claimants AS (
    SELECT snapshot_date, code_departement, annee_mois, arg_max(nb_alloc, record_id) AS nb_alloc
    FROM typed_benefits
    GROUP BY 1, 2, 3
),
offers AS (
    SELECT snapshot_date, code_departement, date AS annee_mois, sum(nombre_d_offres_d_emploi)::BIGINT AS nb_offres
    FROM {{collected_offer_details with stg_offers=typed_offers}}
    GROUP BY ALL
)
SELECT *, nb_alloc / nullif(nb_offres, 0) AS claimants_per_offer
FROM claimants NATURAL FULL JOIN offers
WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL AND coalesce(nb_alloc, nb_offres) IS NOT NULL
