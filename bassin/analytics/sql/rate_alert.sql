SELECT code_departement, departement, derniere_periode, taux_chomage_indemnise,
       (row_number() OVER (ORDER BY taux_chomage_indemnise DESC, code_departement))::INT AS alert_rank
FROM mart_territory_snapshot
WHERE taux_chomage_indemnise > 12
