SELECT code_departement, annee_mois AS derniere_periode, snapshot_date, nb_alloc,
       lag(annee_mois) OVER months AS previous_month, lag(nb_alloc) OVER months AS previous_nb_alloc,
       100 * (nb_alloc - previous_nb_alloc) / nullif(previous_nb_alloc, 0) AS change_pct
FROM (
    SELECT DISTINCT ON (code_departement, annee_mois) *
    FROM typed_benefits
    WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL AND nb_alloc IS NOT NULL
    ORDER BY code_departement, annee_mois, snapshot_date DESC, record_id DESC
)
WINDOW months AS (PARTITION BY code_departement ORDER BY annee_mois)
QUALIFY lead(annee_mois) OVER months IS NULL
