WITH months AS (
    SELECT *
    FROM stg_benefits
    WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL AND nb_alloc IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY code_departement, annee_mois)
)
SELECT m.code_departement, m.annee_mois, m.nb_alloc, m.nb_od + m.nb_reprises AS entries,
       earlier.nb_alloc + entries - m.nb_alloc AS exits,
       exits / nullif(earlier.nb_alloc, 0) AS exit_rate,
       CASE WHEN exits > 0 THEN m.fdd / exits END AS exhausted_share
FROM months m
LEFT JOIN months earlier
  ON earlier.code_departement = m.code_departement AND earlier.annee_mois = m.annee_mois - INTERVAL 1 MONTH
