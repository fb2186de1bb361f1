SELECT row_no, rule, CASE WHEN n IS NULL OR n < 0 OR n >= 100 THEN 'FAIL'
    WHEN rule = 'churn_rate' AND NOT regexp_full_match(replace(replace(text, '<', ''), '>', ''), '-?[0-9]{1,3}(\.[0-9]{1,2})?%?') THEN 'FAIL'
    WHEN n = CASE rule WHEN 'churn_rate' THEN 5 WHEN 'employee_turnover' THEN 20 ELSE 50 END THEN 'WARNING'
    ELSE 'PASS' END AS status, n AS number
FROM {{rule_cells 'churn_rate', 'employee_turnover', 'customer_concentration_risk'}}
