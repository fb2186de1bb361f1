WITH rules AS (FROM sheet_rules WHERE family = 'namesake'),
members AS (
    SELECT rule_id, row_no, name, compare_columns
    FROM (SELECT row_no, name FROM company_sheet QUALIFY row_no = max(row_no) OVER (PARTITION BY company_id))
    JOIN rules ON TRY(regexp_matches(name, '(?i)' || {{unicode_pattern selector}}))
), varying AS (
    SELECT rule_id FROM members JOIN {{attribute_cells}} USING (row_no)
    WHERE populated AND list_contains(compare_columns, column_name) GROUP BY rule_id, column_name HAVING count(DISTINCT cell) > 1
), counted AS (
    SELECT rule_id, min_count, compare_columns,
        (SELECT count(*) FROM members m WHERE m.rule_id = rules.rule_id) AS matches,
        (SELECT count(DISTINCT name) FROM members m WHERE m.rule_id = rules.rule_id) AS distinct_names,
        (SELECT CAST(count(*) AS INT) FROM varying v WHERE v.rule_id = rules.rule_id) AS varying_columns
    FROM rules
)
SELECT rule_id, matches, distinct_names, varying_columns,
    CASE WHEN matches < coalesce(min_count, 2) THEN 'too_few' WHEN distinct_names < matches THEN 'duplicate_names'
        WHEN NOT list_has_all((SELECT list(column_name) FROM attribute_specs), compare_columns) THEN 'missing_column'
        WHEN varying_columns = 0 THEN 'no_difference' ELSE 'pass' END AS outcome
FROM counted
