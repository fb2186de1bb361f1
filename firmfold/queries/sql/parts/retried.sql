-- The relation "earlier", whose issues are "earlier_issues", after a retry with the answers of a stage.
WITH patch AS (
    SELECT run_id, company_name, provider, sr_no, category, ac, parameter, cleaned AS value, asked || '_api' AS source
    FROM (SELECT DISTINCT run_id, company_name, sr_no FROM earlier_issues)
    JOIN (SELECT *, lower({{trimmed provider}}) AS asked FROM deliveries WHERE {{is_asked provider}}) USING (run_id, company_name)
    JOIN {{answers_of <it>}} USING (company_name, asked, sr_no)
    JOIN {{attributes}} USING (sr_no)
), kept AS (
    FROM earlier WHERE {{is_asked provider}} AND sr_no IN (SELECT sr_no FROM {{attributes}})
    QUALIFY row_number() OVER (PARTITION BY run_id, company_name, provider, sr_no ORDER BY row_id DESC) = 1
)
SELECT *, sr_no AS row_id, true AS refilled FROM patch
UNION ALL BY NAME FROM kept ANTI JOIN patch USING (run_id, company_name, provider, sr_no)
UNION ALL BY NAME FROM earlier WHERE NOT {{is_asked provider}}
