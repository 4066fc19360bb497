SELECT code_departement, annee_mois, count(*) AS breaches, max(taux_chomage_indemnise) AS peak_rate,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
FROM {{unemployment_rate with stg_benefits=typed_benefits}} JOIN benefits_raw USING (record_id)
WHERE taux_chomage_indemnise > 12
GROUP BY ALL
