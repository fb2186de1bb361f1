-- The cells of the attribute columns, each with its attribute.
FROM {{all_cells}} JOIN {{attributes}} USING (column_name)
