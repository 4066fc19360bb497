SELECT date, o.code_departement, departement, code_region, region, type_d_emploi, qualification,
       sum(nombre_d_offres_d_emploi)::BIGINT AS nb_offres_collectees,
       population_active,
       round((sum(nombre_d_offres_d_emploi) / nullif(population_active, 0) * 1000)::DECIMAL(38, 11), 4)::DOUBLE
           AS offres_pour_1000_actifs
FROM collected_offer_details o
LEFT JOIN active_population p ON p.code_departement = o.code_departement AND p.annee = year(o.date)
GROUP BY 1, 2, 3, 4, 5, 6, 7, population_active
