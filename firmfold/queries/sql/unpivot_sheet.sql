SELECT row_no, sr_no, company_id, category, ac, parameter, coalesce(cell, '') AS value, 'sample_csv' AS source FROM {{attribute_cells}}
