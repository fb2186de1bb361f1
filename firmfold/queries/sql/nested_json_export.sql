SELECT company_name, generated_at, ids IS NULL AS is_valid, CAST(coalesce(len(ids), 0) AS INT) AS error_count,
    coalesce(ids, []) AS error_ids, golden_rows
FROM (SELECT company_name, max(generated_at) AS generated_at FROM candidate_rows GROUP BY 1)
JOIN (SELECT company_name, list(struct_pack(sr_no, value, source) ORDER BY sr_no) AS golden_rows FROM {{golden_record}} GROUP BY 1)
    USING (company_name)
LEFT JOIN (SELECT company_name, list(sr_no ORDER BY sr_no) AS ids FROM {{golden_strict_errors}} GROUP BY 1) USING (company_name)
