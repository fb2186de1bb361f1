SELECT row_no, rule_id AS rule, CASE WHEN regexp_full_match(url, ready) THEN 'PASS' ELSE 'FAIL' END AS status, url,
    column_name = 'linkedin_url' AND contains(url, '/in/') AS wrong_kind
FROM {{links}} JOIN (SELECT *, {{unicode_pattern pattern}} AS ready FROM sheet_rules WHERE family = 'url' AND {{well_formed pattern}})
    USING (column_name)
