PIVOT (
    SELECT code_departement, year(annee_mois)::INT AS annee, departement, strftime(annee_mois, 'm%m') AS cell,
           score_desequilibre
    FROM mart_imbalance
    WHERE annee_mois IS NOT NULL
)
ON cell IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
USING avg(score_desequilibre)
