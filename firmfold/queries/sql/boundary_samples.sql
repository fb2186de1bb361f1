WITH hits AS (
    SELECT rule_id, count(*) OVER (PARTITION BY rule_id) AS hit_count, row_no, name, text
    FROM (SELECT *, {{numbers cell}}[1] AS n FROM {{attribute_cells}} WHERE populated) JOIN sheet_rules USING (column_name)
    WHERE CASE relation WHEN '<' THEN n < bound WHEN '=' THEN n = bound WHEN '>' THEN n > bound END
    QUALIFY row_no = min(row_no) OVER (PARTITION BY rule_id)
)
SELECT rule_id, CASE WHEN column_name NOT IN (SELECT column_name FROM attribute_specs) THEN 'missing_column'
    WHEN row_no IS NULL THEN 'no_sample' ELSE 'found' END AS outcome, coalesce(hit_count, 0) AS matches, row_no, name, text AS cell
FROM sheet_rules LEFT JOIN hits USING (rule_id) WHERE family = 'sample'
