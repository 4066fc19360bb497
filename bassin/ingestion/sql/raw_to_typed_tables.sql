SELECT source_name, period_text, count(*) AS row_count, count(value) AS value_count, sum(value) AS value_sum
FROM (
    SELECT 'benefits' AS source_name, period_text, nb_alloc AS value FROM typed_benefits
    UNION ALL SELECT 'offers', period_text, nombre_d_offres_d_emploi FROM typed_offers
    UNION ALL SELECT 'jobseekers', period_text, nombre_de_demandeurs_d_emploi FROM typed_jobseekers
    UNION ALL SELECT 'population', period_text, obs_value_niveau FROM typed_population
)
GROUP BY ALL
