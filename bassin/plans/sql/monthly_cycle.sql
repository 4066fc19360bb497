-- The marts of all cycles are built at once, with each cycle's month in front of its territory codes.
WITH cycle_benefits AS (
    SELECT * REPLACE (cycle_month || code_departement AS code_departement)
    FROM {{typed_benefits with benefits_raw=cycle_records}} WHERE source_name = 'benefits'
),
cycle_offers AS (
    SELECT * REPLACE (cycle_month || code_departement AS code_departement)
    FROM {{typed_offers with offers_raw=cycle_records}} WHERE source_name = 'offers'
),
cycle_census AS (
    SELECT * REPLACE (cycle_month || geo AS geo)
    FROM {{typed_population with population_raw=cycle_records}} WHERE source_name = 'population'
),
marts AS (
    SELECT code_departement[:10]::DATE AS cycle_month, * REPLACE (code_departement[11:] AS code_departement)
    FROM {{mart_imbalance with stg_benefits=cycle_benefits stg_offers=cycle_offers stg_population=cycle_census}}
),
sides AS (
    SELECT *, true AS is_new FROM marts
    UNION ALL
    SELECT marts.* REPLACE (next_month AS cycle_month), false
    FROM marts JOIN cycle_months USING (cycle_month)
    WHERE next_month IS NOT NULL
)
SELECT cycle_month, annee_mois, code_departement, nb_alloc,
       CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END AS change_type,
       unnest(arg_max(struct_pack(departement, code_region, region, nb_offres, taux_chomage_indemnise,
                                  population_active, score_desequilibre), is_new))
FROM sides
GROUP BY 1, 2, 3, 4
HAVING max(population_active) - min(population_active) > 0.01 OR count(*) = count(
    DISTINCT (departement, code_region, region, nb_offres, taux_chomage_indemnise, population_active IS NULL)
)
