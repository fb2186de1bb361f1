WITH merged AS (
    SELECT company_name, list(provider ORDER BY place, path) AS providers,
        flatten(list(list_transform(elements, lambda e: coalesce(json_extract_string(e, '$.ID'), '')) ORDER BY place, path)) AS ids,
        flatten(list(json_extract_string(document, '$.validation.issues[*]') ORDER BY place, path)) AS issues
    FROM (SELECT *, {{provider_rank provider}} AS place FROM {{payloads}} WHERE is_current AND readable) GROUP BY 1
)
SELECT company_name, providers, len(ids) AS row_count, ids, len(issues) AS issue_count, issues FROM merged
