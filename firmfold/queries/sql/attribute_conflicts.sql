WITH backed AS (
    SELECT company_name, sr_no, provider, lower(text) AS claim,
        count(DISTINCT provider) OVER (PARTITION BY company_name, sr_no, lower(text)) AS backing
    FROM {{stated_values}}
)
SELECT company_name, sr_no, count(DISTINCT claim) AS value_count, count(DISTINCT provider) AS provider_count,
    first(claim ORDER BY backing DESC, claim) AS top_value, max(backing) AS top_providers
FROM backed GROUP BY 1, 2 HAVING value_count > 1
