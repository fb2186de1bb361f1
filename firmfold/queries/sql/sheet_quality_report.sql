SELECT family, rule, count(*) AS checked, count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'ACCEPTABLE') AS acceptable, count(*) FILTER (status = 'WARNING') AS warned,
    count(*) FILTER (status = 'FAIL') AS failed, min(row_no) FILTER (status = 'FAIL') AS first_failed_row
FROM (
    SELECT 'private_company_rules' AS family, row_no, rule, status FROM {{private_company_rules}}
    UNION ALL SELECT 'sign_rules', row_no, rule, status FROM {{sign_rules}}
    UNION ALL SELECT 'percent_rules', row_no, rule, status FROM {{percent_rules}}
    UNION ALL SELECT 'year_rules', row_no, rule, status FROM {{year_rules}}
    UNION ALL SELECT 'ratio_bands', row_no, rule, status FROM {{ratio_bands}}
    UNION ALL SELECT 'rate_bands', row_no, rule, status FROM {{rate_bands}}
    UNION ALL SELECT 'margin_bands', row_no, rule, status FROM {{margin_bands}}
    UNION ALL SELECT 'length_rules', row_no, rule, status FROM {{length_rules}}
    UNION ALL SELECT 'recency_rules', row_no, rule, status FROM {{recency_rules}}
    UNION ALL SELECT 'url_format_rules', row_no, rule, status FROM {{url_format_rules}}
    UNION ALL SELECT 'list_format_rules', row_no, rule, status FROM {{list_format_rules}}
) GROUP BY 1, 2
