WITH split AS (
    SELECT row_no, rule_id, min_count, coalesce({{unicode_pattern pattern}}, '(?s).*') AS ready,
        CASE WHEN item_separator <> ''
            THEN list_filter(list_transform(string_split(cell, item_separator), lambda p: {{trimmed p}}), lambda p: p <> '')
            ELSE [text] END AS parts
    FROM {{attribute_cells}} JOIN sheet_rules USING (column_name)
    WHERE populated AND family = 'list' AND (pattern IS NULL OR {{well_formed pattern}})
)
SELECT row_no, rule_id AS rule, CASE WHEN len(parts) >= coalesce(min_count, 0)
    AND len(list_filter(parts, lambda p: NOT regexp_full_match(p, ready))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    CAST(len(parts) AS INT) AS entries
FROM split
