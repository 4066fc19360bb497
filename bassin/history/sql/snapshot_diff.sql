WITH days AS (SELECT list(DISTINCT snapshot_date ORDER BY snapshot_date DESC) AS newest FROM offers_raw),
older AS (SELECT * FROM offer_cells_by_snapshot WHERE snapshot_date = (SELECT newest[2] FROM days)),
newer AS (SELECT * FROM offer_cells_by_snapshot WHERE snapshot_date = (SELECT newest[1] FROM days))
SELECT date, code_departement, type_d_offre_d_emploi, type_d_emploi, qualification,
       if(older.snapshot_date IS NULL, 'added', if(newer.snapshot_date IS NULL, 'removed', 'revised')) AS change_type,
       older.value AS old_value, newer.value AS new_value
FROM older FULL JOIN newer USING (date, code_departement, type_d_offre_d_emploi, type_d_emploi, qualification)
WHERE change_type <> 'revised' OR old_value IS DISTINCT FROM new_value
