SELECT annee_mois, code_departement, nb_alloc, nb_od, nb_reprises,
       CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END AS change_type,
       arg_max_null(nb_offres_collectees, is_new) AS nb_offres_collectees,
       arg_max_null(nb_alloc_mois_precedent, is_new) AS nb_alloc_mois_precedent,
       arg_max_null(evolution_alloc_pct, is_new) AS evolution_alloc_pct
FROM (
    SELECT *, true AS is_new FROM mart_monthly_evolution
    UNION ALL
    SELECT *, false FROM {{mart_monthly_evolution with stg_benefits=previous_benefits stg_offers=previous_offers}}
) sides
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) = count(
    DISTINCT (departement, code_region, region, sides.nb_offres_collectees, sides.nb_alloc_mois_precedent)
)
