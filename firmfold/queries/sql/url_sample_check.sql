SELECT rule, status, CAST(count(*) AS INT) AS hits, min(row_no) AS row_no, min_by(url, row_no) AS url
FROM (FROM {{url_format_rules}} QUALIFY row_number() OVER (PARTITION BY rule ORDER BY row_no) <= 20) GROUP BY 1, 2
