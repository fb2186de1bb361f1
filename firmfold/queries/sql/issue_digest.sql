SELECT run_id, company_name, provider, count(*) AS issue_count, list_sort(list(DISTINCT sr_no)) AS failing_ids,
    list('ID ' || sr_no || ': '
        || CASE WHEN row_pos IS NULL OR issue = 'duplicate row for ID' THEN '' ELSE 'row#' || row_pos || ': ' END
        || issue ORDER BY sr_no, seq)[:20] AS messages
FROM {{row_contract_issues}} GROUP BY 1, 2, 3
