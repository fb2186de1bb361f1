-- A value that says nothing.
lower(coalesce({{trimmed <it>}}, '')) IN ('', 'not found', 'n/a', 'na', 'unknown', 'null', 'none', '-')
