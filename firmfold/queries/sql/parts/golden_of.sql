-- The golden record of the named rows, for the companies in the relation "companies".
SELECT company_name, sr_no, coalesce(w.category, a.category) AS category, coalesce(w.ac, a.ac) AS ac,
    coalesce(w.parameter, a.parameter) AS parameter,
    CASE WHEN w.row_id IS NULL THEN 'Not Found' ELSE coalesce(w.value, '') END AS value,
    coalesce(w.source, '') AS source, w.row_id
FROM {{per_attribute companies}} JOIN {{attributes}} a USING (sr_no)
LEFT JOIN {{winners_of <it>}} w USING (company_name, sr_no)
