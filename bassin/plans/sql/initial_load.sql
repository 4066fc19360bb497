SELECT *
FROM {{mart_imbalance with stg_benefits=newest_collected_benefits
                           stg_offers=newest_collected_offers
                           stg_population=newest_collected_population}}
