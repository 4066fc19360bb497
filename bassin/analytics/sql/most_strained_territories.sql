WITH ranks AS (
    SELECT annee_mois,
           (row_number() OVER (PARTITION BY annee_mois ORDER BY max(score_desequilibre) DESC, code_departement))::INT
               AS score_rank,
           code_departement, departement, max(score_desequilibre) AS score_desequilibre
    FROM mart_imbalance
    WHERE score_desequilibre IS NOT NULL
    GROUP BY annee_mois, code_departement, departement
)
SELECT later.*, earlier.score_rank AS previous_rank
FROM ranks later
LEFT JOIN ranks earlier
    ON earlier.code_departement = later.code_departement AND earlier.annee_mois = later.annee_mois - INTERVAL 1 MONTH
WHERE later.score_rank <= 10
