SELECT date, code_departement, type_d_offre_d_emploi, type_d_emploi, qualification,
       arg_max_null(value, snapshot_date) AS nombre_d_offres_d_emploi,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(*) FILTER (is_revised)::INT AS revisions
FROM (
    SELECT *, row_number() OVER cell > 1 AND value IS DISTINCT FROM lag(value) OVER cell AS is_revised
    FROM offer_cells_by_snapshot
    WINDOW cell AS (
        PARTITION BY date, code_departement, type_d_offre_d_emploi, type_d_emploi, qualification ORDER BY snapshot_date
    )
)
GROUP BY ALL
