-- The distinct companies of the named relation, numbered by file name and name.
SELECT company_name, row_number() OVER (ORDER BY {{file_name company_name}}, company_name) AS company_id
FROM (SELECT DISTINCT company_name FROM <it>)
