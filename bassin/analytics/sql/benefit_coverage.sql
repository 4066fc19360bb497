WITH registered AS (
    SELECT champ, date, arg_max(nombre_de_demandeurs_d_emploi, record_id) AS jobseekers
    FROM stg_jobseekers
    WHERE COLUMNS(*) IS NOT NULL AND type_de_donnees = 'Brutes' AND age_detaille = 'Total' AND categorie = 'ABC'
    GROUP BY ALL
),
claimants AS (
    SELECT region AS champ, annee_mois AS date, nb_alloc AS claiming, nb_indemnises AS paid
    FROM stg_benefits
    WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL AND nb_alloc IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY code_departement, annee_mois)
)
SELECT champ, date, jobseekers, count(claiming) AS territories,
       sum(claiming)::BIGINT AS nb_alloc, sum(paid)::BIGINT AS nb_indemnises,
       100 * nb_alloc / nullif(jobseekers, 0) AS claimant_pct, 100 * nb_indemnises / nullif(jobseekers, 0) AS paid_pct
FROM registered LEFT JOIN claimants USING (champ, date)
GROUP BY champ, date, jobseekers
