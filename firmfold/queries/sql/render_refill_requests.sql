SELECT run_id, company_name, provider, sr_no, concat_ws(chr(10),
    'Reply with this one attribute''s value as plain text, or with ''Not Found''. Separate items by '';''.',
    'Company: ' || company_name, 'ID: ' || sr_no, 'Attribute: ' || a.parameter, 'Category: ' || category, 'Meaning: ' || description,
    'Kind: ' || ac, 'Type: ' || a.data_type, 'Nullability: ' || nullability,
    CASE WHEN bare_pattern NOT IN ('', '[]', 'N/A') THEN 'Pattern: ' || bare_pattern END,
    'Minimum: ' || minimum_element, 'Maximum: ' || maximum_element, 'Issues with your last answer: ' || own_issues) AS request
FROM {{refill_worklist}} JOIN {{attributes}} a USING (sr_no)
