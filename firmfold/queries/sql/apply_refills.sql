WITH deliveries AS (SELECT DISTINCT run_id, company_name, provider FROM candidate_rows),
earlier AS (SELECT *, false AS refilled FROM {{numbered_candidates}}), earlier_issues AS {{issues_of earlier}}
SELECT run_id, company_name, provider, sr_no, category, ac, parameter, value, source, refilled
FROM {{retried 'round1'}} WHERE {{is_asked provider}}
