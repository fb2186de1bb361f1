-- The export's rows that name a company, with the name trimmed and the id's number.
SELECT * REPLACE ({{trimmed company_name}} AS company_name), {{id_number id}} AS sr_no
FROM export_rows WHERE NOT {{blank company_name}}
