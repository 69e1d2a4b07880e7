-- retail
SELECT dataset,
       list(column_name ORDER BY column_position, column_name, data_type) AS column_names,
       list(data_type ORDER BY column_position, column_name, data_type) AS declared_types,
       count(*) AS columns
FROM retail_registry GROUP BY dataset
