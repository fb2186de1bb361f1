-- A sheet cell that holds something.
upper(coalesce({{trimmed <it>}}, '')) NOT IN ('', 'NULL', 'NONE', 'NAN')
