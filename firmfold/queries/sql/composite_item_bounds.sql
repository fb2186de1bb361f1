SELECT row_id, sr_no, CAST(len({{items value}}) AS INT) AS item_count,
    CASE WHEN item_count < minimum_element THEN 'too_few' WHEN item_count > maximum_element THEN 'too_many' END AS issue,
    CASE issue WHEN 'too_few' THEN minimum_element ELSE maximum_element END AS bound
FROM {{stated_values}} JOIN {{attributes}} a USING (sr_no)
WHERE a.ac = 'Composite' AND issue IS NOT NULL
