SELECT column_name, required, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (populated) AS populated_count, count(*) FILTER (populated AND NOT {{missing cell}}) AS informative_count,
    count(*) FILTER (is_private) AS private_rows, count(*) FILTER (is_private AND populated) AS private_populated
FROM {{attribute_cells}} GROUP BY 1, 2
