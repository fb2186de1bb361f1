WITH stored AS MATERIALIZED {{exported_records}}, fresh AS MATERIALIZED (
    SELECT company_name, list(CASE WHEN column_name = 'name' AND {{blank value}} THEN {{trimmed company_name}}
        ELSE {{trimmed value}} END ORDER BY sr_no) AS new_values
    FROM {{consolidate_profiles}} JOIN {{attributes}} USING (sr_no) GROUP BY 1
), newcomers AS (FROM fresh ANTI JOIN stored USING (company_name))
SELECT company_id, company_name,
    CASE WHEN new_values IS NULL THEN 'kept' WHEN new_values = attribute_values THEN 'unchanged' ELSE 'updated' END AS action,
    CAST(len(list_filter(list_zip(attribute_values, coalesce(new_values, attribute_values)), lambda pair: pair[1] <> pair[2])) AS INT)
        AS changed_cells,
    coalesce(new_values, attribute_values) AS attribute_values
FROM stored LEFT JOIN fresh USING (company_name)
UNION ALL
SELECT company_id + (SELECT count(*) FROM stored), company_name, 'inserted', 0, new_values
FROM newcomers JOIN {{company_ids newcomers}} USING (company_name)
