WITH failed AS (SELECT DISTINCT response_id, company_name, provider, error FROM provider_responses WHERE error IS NOT NULL)
SELECT response_id, sr_no, company_name, provider, category, ac, parameter, 'Not Found' AS value,
    {{source_label provider}} AS source, 'provider_error: ' || error AS issue
FROM {{per_attribute failed}} JOIN {{attributes}} USING (sr_no)
