SELECT code_departement, min(annee_mois) AS first_month, max(annee_mois) AS last_month, count(*)::INT AS spell_months,
       max(rate) AS peak_rate, first(annee_mois ORDER BY rate DESC, annee_mois) AS peak_month,
       last_month = any_value(series_end) AS is_ongoing
FROM (
    SELECT *, max(annee_mois) OVER (PARTITION BY code_departement) AS series_end,
           annee_mois - to_months(
               (count(*) FILTER (rate > 12) OVER (PARTITION BY code_departement ORDER BY annee_mois))::INT
           ) AS spell
    FROM rate_series
)
WHERE rate > 12
GROUP BY code_departement, spell
