SELECT * EXCLUDE (doc),
       CASE source_name WHEN 'benefits' THEN {{text annee_mois}}
                        WHEN 'population' THEN {{text dimensions.TIME_PERIOD}}
                        ELSE {{text date}} END AS period_text,
       CASE source_name WHEN 'jobseekers' THEN {{text champ}}
                        WHEN 'population' THEN {{text dimensions.GEO}}
                        ELSE {{text code_departement}} END AS area_text,
       CASE source_name WHEN 'benefits' THEN {{whole nb_alloc}}
                        WHEN 'offers' THEN {{whole nombre_d_offres_d_emploi}}
                        WHEN 'jobseekers' THEN {{whole nombre_de_demandeurs_d_emploi}}
                        ELSE {{decimal measures.OBS_VALUE_NIVEAU.value}} END AS main_value
FROM (SELECT *, raw_data AS doc FROM landed_records)
