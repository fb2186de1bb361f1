-- The validation object is spelled without spaces, its keys in the order in which they were written.
SELECT company_name, provider, generated_at, coalesce(CAST(document ->> '$.row_count' AS INT), 0) AS row_count,
    path AS source_file, content AS payload,
    coalesce(CAST(json_extract(document, '$.validation') AS VARCHAR), '{}') AS validation,
    min(month) OVER same_key AS created_at, month AS updated_at
FROM (SELECT *, CAST(date_trunc('month', written_at) AS TIMESTAMP) AS month FROM {{payloads}} WHERE readable)
WINDOW same_key AS (PARTITION BY company_name, provider)
QUALIFY row_number() OVER (same_key ORDER BY month DESC, file_id DESC) = 1
