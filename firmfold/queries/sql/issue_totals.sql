WITH counted AS (
    SELECT run_id, company_name, provider, 1 AS is_row FROM candidate_rows
    UNION ALL SELECT run_id, company_name, provider, 0 FROM {{row_contract_issues}}
), levels AS (
    SELECT 'delivery' AS level, * FROM counted
    UNION ALL SELECT 'company', run_id, company_name, '', is_row FROM counted
    UNION ALL SELECT 'run', run_id, '', '', is_row FROM counted
)
SELECT level, run_id, company_name, provider, count(*) FILTER (is_row = 1) AS row_count,
    count(*) FILTER (is_row = 0) AS issue_count, issue_count = 0 AS passed
FROM levels GROUP BY 1, 2, 3, 4
