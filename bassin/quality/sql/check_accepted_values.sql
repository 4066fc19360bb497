SELECT model, column_name, value_field, count(*) AS n_records FROM refused_categories GROUP BY ALL
