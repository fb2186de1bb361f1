-- Null, or nothing but white space.
coalesce({{trimmed <it>}}, '') = ''
