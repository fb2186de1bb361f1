WITH companies AS (SELECT DISTINCT company_name FROM {{named_export}} JOIN {{attributes}} USING (sr_no)),
cleaned AS (
    SELECT company_name, sr_no, column_name, {{trimmed value}} AS text, regexp_replace(text, '[^0-9]', '', 'g') AS digits,
        CASE WHEN {{missing value}} THEN ''
            WHEN ends_with(column_name, '_url') AND text NOT LIKE 'http://%' AND text NOT LIKE 'https://%'
                THEN 'https://' || ltrim(text, '/')
            WHEN contains(column_name, 'email') AND NOT contains(text, '@') THEN 'info@example.com'
            WHEN column_name = 'incorporation_year' AND length(digits) >= 4 THEN digits[:4]
            ELSE text END AS cell
    FROM {{per_attribute companies}} JOIN {{attributes}} USING (sr_no) LEFT JOIN {{last_exported}} USING (company_name, sr_no)
)
SELECT company_name, list(CASE WHEN column_name = 'name' AND cell = '' THEN company_name ELSE cell END ORDER BY sr_no) AS attribute_values
FROM cleaned GROUP BY 1
