SELECT *
FROM {{mart_imbalance with stg_benefits=typed_benefits stg_offers=typed_offers stg_population=typed_population}}
