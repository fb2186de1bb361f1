SELECT row_no, rule, CASE WHEN CASE rule WHEN 'annual_profit' THEN n IS NOT NULL OR zero_like WHEN 'yoy_growth_rate' THEN n IS NOT NULL
    WHEN 'net_promoter_score' THEN trunc(n) BETWEEN -100 AND 100 ELSE n <> 0 END THEN 'PASS' ELSE 'FAIL' END AS status,
    n AS number, zero_like
FROM (
    SELECT *, list_contains(numbers, 0) OR regexp_matches(lower(cell), 'zero|break-even|breakeven') AS zero_like
    FROM {{rule_cells 'annual_profit', 'yoy_growth_rate', 'net_promoter_score', 'burn_rate'}}
)
