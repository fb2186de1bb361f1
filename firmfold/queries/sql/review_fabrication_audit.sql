SELECT review_id, row_pos, p.company_name, p.sr_no,
    CASE WHEN bool_or(row_id IS NOT NULL AND coalesce({{trimmed c.source}}, '') = coalesce({{trimmed p.source}}, '')) THEN 'copied'
        WHEN count(row_id) > 0 THEN 'wrong_source' WHEN bool_or({{missing p.value}}) THEN 'placeholder' ELSE 'invented' END AS verdict
FROM {{parse_review_responses}} p LEFT JOIN {{numbered_candidates}} c
    ON p.company_name = c.company_name AND p.sr_no = c.sr_no AND coalesce({{trimmed p.value}}, '') = coalesce(c.text, '')
GROUP BY 1, 2, 3, 4
