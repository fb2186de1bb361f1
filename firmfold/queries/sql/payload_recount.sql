WITH deliveries AS (SELECT *, path AS run_id FROM {{payloads}} WHERE is_current AND readable),
delivered AS (SELECT * EXCLUDE (row_pos), path AS run_id, row_pos AS row_id, {{id_number id}} AS sr_no FROM {{payload_rows}})
SELECT path, company_name, provider, coalesce(CAST(document ->> '$.row_count' AS INT), 0) AS declared_rows,
    CAST(len(elements) AS INT) AS actual_rows,
    coalesce(CAST(document ->> '$.validation.issue_count' AS INT), 0) AS declared_issues, coalesce(found, 0) AS actual_issues,
    declared_rows <> actual_rows OR declared_issues <> actual_issues AS stale
FROM deliveries LEFT JOIN (SELECT run_id, count(*) AS found FROM {{issues_of delivered}} GROUP BY 1) USING (run_id)
