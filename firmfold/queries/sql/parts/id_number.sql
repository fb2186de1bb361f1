-- The number of a numeric id; otherwise null.
CASE WHEN regexp_full_match({{trimmed <it>}}, '[0-9]{1,18}') THEN CAST({{trimmed <it>}} AS BIGINT) END
