SELECT min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS copies, count(DISTINCT company_id) AS company_ids, name
FROM (SELECT row_no, company_id, name, list(cell ORDER BY sr_no) AS cells FROM {{attribute_cells}} GROUP BY 1, 2, 3)
GROUP BY cells, name HAVING copies > 1
