WITH parsed AS (
    SELECT row_no, rule AS column_name, {{numbers replace(cell, '$', '')}}[1] AS figure,
        lower(regexp_extract(replace(cell, '$', ''), '[0-9][0-9,]*(?:\.[0-9]+)?[\s\pZ\x0B\x85]*([A-Za-z]*)', 1)) AS unit
    FROM {{rule_cells 'annual_revenue', 'annual_profit', 'valuation', 'total_capital_raised', 'burn_rate', 'tam', 'sam', 'som'}}
)
SELECT row_no, column_name, figure, figure * CASE WHEN unit IN ('k', 'thousand') THEN 1e3 WHEN unit IN ('m', 'million') THEN 1e6
    WHEN unit IN ('b', 'billion') THEN 1e9 WHEN unit IN ('t', 'trillion') THEN 1e12 ELSE 1 END AS amount
FROM parsed
