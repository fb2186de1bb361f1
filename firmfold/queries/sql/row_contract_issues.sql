WITH deliveries AS (SELECT DISTINCT run_id, company_name, provider FROM candidate_rows),
delivered AS {{numbered_candidates}}
FROM {{issues_of delivered}}
