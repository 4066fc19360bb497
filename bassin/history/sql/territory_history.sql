WITH labels AS (
    SELECT code_departement, date, departement, code_region
    FROM stg_offers
    WHERE code_departement IS NOT NULL AND date IS NOT NULL AND departement IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY code_departement, date ORDER BY count(*) DESC, departement, code_region) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY code_departement ORDER BY date)
              - row_number() OVER (PARTITION BY code_departement, departement, code_region ORDER BY date) AS island
    FROM labels
)
SELECT code_departement, (row_number() OVER runs)::INT AS version_number, departement, code_region,
       min(date) AS valid_from, lead(min(date)) OVER runs AS valid_to
FROM islands
GROUP BY code_departement, departement, code_region, island
WINDOW runs AS (PARTITION BY code_departement ORDER BY min(date))
