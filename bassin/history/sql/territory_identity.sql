WITH RECURSIVE names AS (
    SELECT DISTINCT code_departement, nullif(lower(trim(nfc_normalize(departement), ' ')), '') AS name
    FROM (SELECT * FROM stg_benefits UNION ALL BY NAME SELECT * FROM stg_offers)
    WHERE code_departement IS NOT NULL
),
reach (origin, reached) AS (
    SELECT code_departement, code_departement FROM names
    UNION
    SELECT origin, there.code_departement
    FROM reach JOIN names here ON here.code_departement = reached JOIN names there USING (name)
)
SELECT origin AS code_departement, min(reached) AS group_code, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY origin
