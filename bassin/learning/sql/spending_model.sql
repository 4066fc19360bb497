WITH months AS (
    SELECT code_departement, annee_mois, depense,
           coalesce(year(annee_mois) < 2024 AND depense > 0, false) AS is_training,
           ln(nb_indemnises) AS x, ln(aj_moy) AS z, CASE WHEN depense > 0 THEN ln(depense) END AS y
    FROM stg_benefits
    WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL AND nb_indemnises > 0 AND aj_moy > 0
    QUALIFY record_id = max(record_id) OVER (PARTITION BY code_departement, annee_mois)
),
fit AS (
    SELECT nullif(var_pop(x) * var_pop(z) - covar_pop(x, z) ** 2, 0) AS determinant,
           (covar_pop(x, y) * var_pop(z) - covar_pop(z, y) * covar_pop(x, z)) / determinant AS b,
           (covar_pop(z, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, z)) / determinant AS c,
           avg(y) - b * avg(x) - c * avg(z) AS a
    FROM months
    WHERE is_training
)
SELECT * EXCLUDE (x, y, z), depense / predicted AS actual_to_predicted
FROM (SELECT *, (SELECT exp(a + b * x + c * z) FROM fit) AS predicted FROM months)
