SELECT run_id, company_name, count(*) AS row_count, first(row_id ORDER BY place, row_id) AS first_row_id,
    last(row_id ORDER BY place, row_id) AS last_row_id,
    CAST(json_object('rows', list({{file_row id}} ORDER BY place, row_id)) AS VARCHAR) AS request
FROM (SELECT *, {{provider_rank provider}} AS place FROM candidate_rows) GROUP BY 1, 2
