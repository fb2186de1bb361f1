SELECT row_no, company_id, CAST(count(*) FILTER (populated) AS INT) AS populated_count, populated_count >= 20 AS sufficient,
    coalesce(list(column_name ORDER BY sr_no) FILTER (required AND NOT populated), []) AS required_gaps
FROM {{attribute_cells}} GROUP BY 1, 2
