WITH rules AS MATERIALIZED (
    SELECT rule_id, column_name, coalesce({{unicode_pattern selector}}, '') AS finder, coalesce({{unicode_pattern pattern}}, '(?s).*') AS ready,
        CASE WHEN column_name NOT IN (SELECT column_name FROM attribute_specs) THEN 'missing_column'
            WHEN NOT ({{well_formed finder}} AND {{well_formed ready}}) THEN 'bad_rule' END AS obstacle
    FROM sheet_rules WHERE family = 'custom'
), tested AS (
    SELECT rule_id, row_no, regexp_full_match(text, ready) AS ok FROM {{attribute_cells}} JOIN rules USING (column_name)
    WHERE obstacle IS NULL AND populated AND TRY(regexp_matches(text, finder))
)
SELECT rule_id, coalesce(any_value(obstacle), CASE WHEN count(ok) = 0 THEN 'no_sample' WHEN bool_and(ok) THEN 'pass' ELSE 'fail' END) AS outcome,
    count(ok) AS selected, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed,
    min(row_no) AS first_selected_row, min(row_no) FILTER (NOT ok) AS first_failed_row
FROM rules LEFT JOIN tested USING (rule_id) GROUP BY 1
