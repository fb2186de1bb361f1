-- One row per sheet record and column, the optional columns included.
SELECT row_no, company_id, record_name AS name, nature IN ('Private', 'Privately Held', 'Subsidiary', 'Partnership') AS is_private,
    column_name, cell, {{trimmed cell}} AS text, {{populated cell}} AS populated
FROM (SELECT *, name AS record_name, nature_of_company AS nature FROM company_sheet)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, company_id, exported_at, record_name, nature))))
