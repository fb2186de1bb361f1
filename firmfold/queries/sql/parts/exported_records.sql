-- The long export as numbered wide records.
WITH companies AS (
    SELECT company_name, row_number() OVER (ORDER BY min(line_no)) AS company_id FROM {{named_export}} GROUP BY 1
)
SELECT company_id, company_name, list(CASE WHEN column_name = 'name' AND {{blank value}} THEN company_name
    ELSE coalesce({{trimmed value}}, '') END ORDER BY sr_no) AS attribute_values
FROM {{per_attribute companies}} JOIN {{attributes}} USING (sr_no) LEFT JOIN {{last_exported}} USING (company_name, sr_no)
GROUP BY 1, 2
