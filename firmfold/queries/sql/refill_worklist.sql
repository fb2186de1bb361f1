WITH issues AS MATERIALIZED {{row_contract_issues}}
SELECT run_id, company_name, provider, sr_no, parameter, data_type, coalesce(string_agg(issue, '; ' ORDER BY seq), 'N/A') AS own_issues
FROM (SELECT DISTINCT run_id, company_name, sr_no FROM issues)
JOIN (SELECT DISTINCT run_id, company_name, provider FROM candidate_rows WHERE {{is_asked provider}}) USING (run_id, company_name)
JOIN {{attributes}} USING (sr_no)
LEFT JOIN issues USING (run_id, company_name, provider, sr_no)
GROUP BY 1, 2, 3, 4, 5, 6
