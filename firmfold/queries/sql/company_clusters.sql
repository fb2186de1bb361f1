WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT DISTINCT company_id, column_name, lower(text) AS contact FROM {{all_cells}}
    WHERE populated AND NOT {{missing cell}}
        AND (column_name IN ('website_url', 'linkedin_url') OR column_name = 'primary_contact_email' AND contains(cell, '@'))
), reached(company_id, origin) AS (
    SELECT DISTINCT company_id, company_id FROM company_sheet
    UNION
    SELECT there.company_id, origin FROM reached JOIN contacts here USING (company_id) JOIN contacts there USING (column_name, contact)
)
SELECT company_id, min(origin) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
