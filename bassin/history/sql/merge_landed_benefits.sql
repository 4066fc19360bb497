SELECT code_departement, annee_mois, nb_alloc, nb_indemnises, depense, file_id,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(record_id) OVER (PARTITION BY code_departement, annee_mois) > 0 THEN 'replaced'
            ELSE 'inserted' END AS merge_action
FROM (
    SELECT * FROM stg_benefits
    UNION ALL BY NAME
    SELECT * FROM {{typed_benefits with benefits_raw=landed_records}} WHERE source_name = 'benefits'
)
WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL AND nb_alloc IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY code_departement, annee_mois
    ORDER BY landed_at DESC NULLS LAST, file_id DESC, item_number DESC, record_id DESC
)
