WITH trends AS (
    SELECT now.*,
           if(count(*) = 13,
              sum(near.nb_alloc / if(abs(datediff('month', near.annee_mois, now.annee_mois)) = 6, 2, 1)) / 12,
              NULL) AS trend
    FROM claimant_series now JOIN claimant_series near USING (code_departement)
    WHERE abs(datediff('month', near.annee_mois, now.annee_mois)) <= 6
    GROUP BY 1, 2, 3
)
SELECT *,
       avg(nb_alloc / trend) FILTER (trend > 0) OVER (PARTITION BY code_departement, month(annee_mois))
           AS seasonal_factor,
       nb_alloc / nullif(seasonal_factor, 0) AS adjusted
FROM trends
