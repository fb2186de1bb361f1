-- Whether the cells of a row, other than its id, keep the row contract.
coalesce(lower({{trimmed <it>.ac}}) IN ('atomic', 'composite'), false)
AND NOT ({{blank <it>.parameter}} OR {{blank <it>.value}} OR {{blank <it>.source}})
