SELECT company_name, file_name, row_count, count(*) OVER (PARTITION BY file_name) - 1 AS sharers
FROM (SELECT company_name, {{file_name company_name}} AS file_name, count(*) AS row_count FROM candidate_rows GROUP BY 1)
