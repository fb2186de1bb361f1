-- Sorts the candidates "c" of the attribute "a" from best to worst.
CASE WHEN {{missing c.value}} THEN [1, 0, 0, c.row_id] ELSE [
    -CASE a.ac WHEN 'Atomic' THEN 1 ELSE len({{items c.value}}) END,
    -length({{trimmed c.value}}), CAST({{blank c.source}} AS INT), c.row_id] END
