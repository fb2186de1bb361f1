SELECT row_no, rule, CASE
    WHEN rule = 'customer_payback_period' AND (contains(cell, '∞') OR cell ILIKE '%inf%') THEN 'FAIL'
    WHEN n IS NULL THEN NULL
    WHEN rule = 'r_and_d_investment' AND n < 0 THEN 'FAIL'
    WHEN rule IN ('r_and_d_investment', 'sales_marketing_spend_pct') AND n IN (0, 100) THEN 'WARNING'
    WHEN rule IN ('r_and_d_investment', 'sales_marketing_spend_pct') AND n > 100 THEN 'ACCEPTABLE'
    WHEN contains(rule, 'margin') AND n = 0 THEN 'ACCEPTABLE'
    WHEN rule IN ('operating_margin_pct', 'net_margin_pct') AND n IN (-100, 100) THEN 'WARNING'
    WHEN rule = 'ebitda_margin_pct' AND (n = -100 OR n > 100) THEN 'WARNING'
    WHEN rule = 'customer_payback_period' AND (n = 0 OR n >= 24) THEN 'WARNING'
    WHEN rule = 'customer_payback_period' AND n = 12 THEN 'ACCEPTABLE'
    ELSE 'PASS' END AS status
FROM {{rule_cells 'r_and_d_investment', 'sales_marketing_spend_pct', 'operating_margin_pct', 'net_margin_pct',
    'ebitda_margin_pct', 'customer_payback_period'}}
WHERE status IS NOT NULL
