SELECT count(DISTINCT code_departement) AS territories, 96 AS minimum, territories >= 96 AS passed
FROM mart_territory_snapshot
