SELECT *, (under_15 + from_65) / nullif(from_15_to_24 + from_25_to_54 + from_55_to_64, 0) AS dependency_ratio
FROM (
    PIVOT (
        SELECT *, try_cast(time_period AS INT) AS annee
        FROM stg_population
        WHERE rp_measure = 'POP' AND sex IN ('M', 'F', '_T') AND geo IS NOT NULL AND obs_value_niveau IS NOT NULL
          AND time_period SIMILAR TO '\d{4}' AND age IN ('Y_LT15', 'Y15T24', 'Y25T54', 'Y55T64', 'Y_GE65')
    )
    ON age IN ('Y_LT15' AS under_15, 'Y15T24' AS from_15_to_24, 'Y25T54' AS from_25_to_54,
               'Y55T64' AS from_55_to_64, 'Y_GE65' AS from_65)
    USING arg_max(obs_value_niveau, record_id)
    GROUP BY geo, annee, sex
)
