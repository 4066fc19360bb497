WITH figures AS (
    SELECT collection, snapshot_date, code_departement, annee_mois, arg_max(nb_alloc, record_id) AS value
    FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS collection FROM typed_benefits)
    WHERE nb_alloc IS NOT NULL
    GROUP BY ALL
)
SELECT newer.snapshot_date, annee_mois, count(*) AS territories,
       count(*) FILTER (newer.value <> older.value) AS revised,
       sum(newer.value - older.value)::BIGINT AS net_change,
       100 * sum(abs(newer.value - older.value)) / nullif(sum(older.value), 0) AS abs_revision_pct
FROM figures newer JOIN figures older USING (code_departement, annee_mois)
WHERE older.collection = newer.collection - 1
GROUP BY ALL
