WITH calls AS MATERIALIZED (
    SELECT 0 AS run_id, company_name, provider, response_id, response_id IS NULL OR error IS NOT NULL AS failed
    FROM {{calls_due}} LEFT JOIN provider_responses USING (company_name, provider)
    QUALIFY row_number() OVER (PARTITION BY company_name, provider ORDER BY response_id DESC) = 1
), deliveries AS (SELECT run_id, company_name, provider FROM calls WHERE NOT failed),
failed_calls AS (FROM calls WHERE failed),
parsed AS MATERIALIZED (
    SELECT 0 AS run_id, company_name, provider, sr_no, p.category, p.ac, p.parameter, value, provider || '_api' AS source, row_pos AS row_id
    FROM {{parse_markdown_responses}} p JOIN {{attributes}} ON sr_no = {{id_number id}}
    WHERE response_id IN (SELECT response_id FROM calls WHERE NOT failed)
), refills AS MATERIALIZED (
    SELECT company_name, asked AS provider, sr_no, category, ac, parameter, cleaned AS value, asked || '_api' AS source
    FROM (SELECT DISTINCT company_name, provider AS asked, sr_no FROM {{issues_of parsed}})
    JOIN {{answers_of 'collect'}} USING (company_name, asked, sr_no) JOIN {{attributes}} USING (sr_no)
)
SELECT *, 'refill' AS origin FROM refills
UNION ALL (
    SELECT * EXCLUDE (run_id, row_id), 'parsed' FROM parsed ANTI JOIN refills USING (company_name, provider, sr_no)
    QUALIFY row_number() OVER (PARTITION BY company_name, provider, sr_no ORDER BY row_id DESC) = 1
)
UNION ALL
SELECT company_name, provider, sr_no, category, ac, parameter, 'Not Found', provider || '_api', 'failed'
FROM {{per_attribute failed_calls}} JOIN {{attributes}} USING (sr_no)
