SELECT row_no, column_name AS rule, CASE WHEN length(cell) BETWEEN shortest AND longest THEN 'PASS' ELSE 'FAIL' END AS status,
    CAST(length(cell) AS INT) AS text_length
FROM {{all_cells}} JOIN (VALUES ('short_name', 0, 50), ('overview_text', 200, 500), ('mission_statement', 0, 500),
    ('core_value_proposition', 0, 2000), ('sustainability_csr', 0, 2000), ('crisis_behavior', 0, 2000)
) limits(column_name, shortest, longest) USING (column_name)
WHERE populated
