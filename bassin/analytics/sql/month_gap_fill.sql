WITH months AS (
    SELECT code_departement, unnest(generate_series(min(annee_mois), max(annee_mois), INTERVAL 1 MONTH))::DATE AS month
    FROM claimant_series
    GROUP BY 1
)
SELECT m.code_departement, month AS annee_mois,
       before.nb_alloc + (after.nb_alloc - before.nb_alloc) * datediff('month', before.annee_mois, month)
           / greatest(datediff('month', before.annee_mois, after.annee_mois), 1) AS claimants,
       before.annee_mois < month AS is_filled
FROM months m
ASOF JOIN claimant_series before ON before.code_departement = m.code_departement AND before.annee_mois <= month
ASOF JOIN claimant_series after ON after.code_departement = m.code_departement AND after.annee_mois >= month
