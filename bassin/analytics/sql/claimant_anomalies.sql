WITH changes AS (
    SELECT now.*, 100 * (now.nb_alloc - past.nb_alloc) / past.nb_alloc AS change_pct
    FROM claimant_series now JOIN claimant_series past USING (code_departement)
    WHERE datediff('month', past.annee_mois, now.annee_mois) = 1 AND past.nb_alloc > 0
),
usual AS (
    SELECT code_departement, median(change_pct) AS median_change, mad(change_pct) AS spread
    FROM changes
    GROUP BY 1
    HAVING count(*) >= 12 AND spread > 0
)
SELECT * EXCLUDE (spread), 0.6745 * (change_pct - median_change) / spread AS robust_score
FROM changes JOIN usual USING (code_departement)
WHERE abs(robust_score) > 3.5
