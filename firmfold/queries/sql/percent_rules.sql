SELECT row_no, rule, CASE WHEN CASE rule
    WHEN 'yoy_growth_rate' THEN n IS NOT NULL
    WHEN 'net_promoter_score' THEN n BETWEEN -100 AND 100
    WHEN 'revenue_mix' THEN len(numbers) >= 2 AND abs(list_sum(numbers) - 100) <= 1e-9
    WHEN 'brand_sentiment_score' THEN lower(text) IN ('positive', 'neutral', 'negative') OR regexp_full_match(text, '[0-9]{1,3}') AND n <= 100
    ELSE n BETWEEN 0 AND 100 END THEN 'PASS' ELSE 'FAIL' END AS status
FROM {{rule_cells 'market_share_percentage', 'churn_rate', 'employee_turnover', 'yoy_growth_rate', 'net_promoter_score',
    'revenue_mix', 'brand_sentiment_score'}}
