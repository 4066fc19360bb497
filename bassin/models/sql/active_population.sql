SELECT geo AS code_departement, try_cast(time_period AS INT) AS annee, sum(obs_value_niveau) AS population_active
FROM stg_population
WHERE sex = '_T' AND age IN ('Y15T24', 'Y25T54', 'Y55T64') AND geo IS NOT NULL AND time_period SIMILAR TO '\d{4}'
GROUP BY ALL
