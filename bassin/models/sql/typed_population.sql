SELECT * EXCLUDE (doc),
       {{text dimensions.TIME_PERIOD}} AS period_text,
       {{text dimensions.AGE}} AS age,
       {{text dimensions.GEO}} AS geo,
       {{text dimensions.RP_MEASURE}} AS rp_measure,
       {{text dimensions.SEX}} AS sex,
       {{text dimensions.TIME_PERIOD}} AS time_period,
       {{decimal measures.OBS_VALUE_NIVEAU.value}} AS obs_value_niveau
FROM (SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data END AS doc FROM population_raw)
