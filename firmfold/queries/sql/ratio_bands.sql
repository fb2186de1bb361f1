SELECT row_no, rule, CASE rule
    WHEN 'cac_ltv_ratio' THEN CASE WHEN n IS NULL OR n < 0 OR n > 1 THEN 'FAIL' WHEN n = 0 OR n BETWEEN 0.2 AND 0.5 THEN 'PASS' ELSE 'WARNING' END
    WHEN 'burn_multiplier' THEN CASE WHEN n IS NULL OR n < 0 OR n >= 2 THEN 'FAIL' WHEN n = 0 THEN 'PASS'
        WHEN n <= 1.5 THEN 'ACCEPTABLE' ELSE 'WARNING' END
    ELSE CASE WHEN lower(text) = 'fixed only' THEN 'ACCEPTABLE' WHEN NOT regexp_full_match(text, '[0-9]{1,3}:[0-9]{1,3}') THEN 'FAIL'
        WHEN numbers = [0, 100] THEN 'WARNING' WHEN numbers = [100, 0] THEN 'ACCEPTABLE'
        WHEN list_sum(numbers) = 100 THEN 'PASS' ELSE 'FAIL' END END AS status
FROM {{rule_cells 'cac_ltv_ratio', 'burn_multiplier', 'fixed_vs_variable_pay'}}
