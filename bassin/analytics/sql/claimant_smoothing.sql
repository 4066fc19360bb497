WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY code_departement ORDER BY annee_mois) AS step FROM claimant_series
),
states AS (
    SELECT *, NULL::DOUBLE AS forecast, nb_alloc::DOUBLE AS smoothed, 0::DOUBLE AS slope FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, smoothed + slope, (steps.nb_alloc + smoothed + slope) / 2,
           0.2 * ((steps.nb_alloc + smoothed + slope) / 2 - smoothed) + 0.8 * slope
    FROM states JOIN steps ON steps.code_departement = states.code_departement AND steps.step = states.step + 1
)
SELECT * EXCLUDE (step) FROM states
