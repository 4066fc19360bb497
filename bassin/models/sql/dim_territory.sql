SELECT DISTINCT ON (code_departement) code_departement, departement, code_region, region
FROM stg_offers
WHERE code_departement IS NOT NULL
ORDER BY code_departement, code_region NULLS LAST, departement NULLS LAST, region NULLS LAST
