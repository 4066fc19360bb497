SELECT code_departement, code_region, taux_chomage_indemnise, map_class, national_rank, region_rank
FROM mart_territory_snapshot
LEFT JOIN (
    SELECT code_departement,
           (1 + 5 * (rank() OVER (ORDER BY taux_chomage_indemnise) - 1) // count(*) OVER ())::INT AS map_class,
           (rank() OVER (ORDER BY taux_chomage_indemnise DESC))::INT AS national_rank,
           (rank() OVER (PARTITION BY code_region ORDER BY taux_chomage_indemnise DESC))::INT AS region_rank
    FROM mart_territory_snapshot
    WHERE taux_chomage_indemnise IS NOT NULL
) USING (code_departement)
