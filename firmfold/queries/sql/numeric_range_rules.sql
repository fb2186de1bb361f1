WITH ratings AS (
    SELECT row_no, rule, regexp_replace(cell, '[\s\pZ\x0B\x85$,%KMBTkmbt]', '', 'g') AS rest, NULL AS part,
        CASE WHEN rule = 'website_rating' THEN 0 ELSE 1 END AS lowest, CASE WHEN rule = 'website_rating' THEN 10 ELSE 5 END AS highest
    FROM {{rule_cells 'website_rating', 'glassdoor_rating', 'indeed_rating', 'google_rating'}}
), sizes AS (
    SELECT row_no, rule, regexp_replace(regexp_replace(cell, '[\s\pZ\x0B\x85$,%KMBTkmbt+<>]', '', 'g'), '[A-Za-z]+$', '') AS rest,
        regexp_extract(rest, '^([^–-]*)[–-]', 1) AS part, 0 AS lowest, CAST('infinity' AS DOUBLE) AS highest
    FROM {{rule_cells 'employee_size', 'hiring_velocity', 'office_count', 'website_traffic_rank', 'social_media_followers',
        'annual_revenue', 'valuation', 'total_capital_raised', 'customer_acquisition_cost', 'customer_lifetime_value',
        'runway_months', 'burn_multiplier', 'r_and_d_investment', 'training_spend', 'tam', 'sam', 'som'}}
), figures AS (
    SELECT *, coalesce(regexp_full_match(part, '[-+]?[0-9]+(\.[0-9]+)?'), false) AS from_range,
        CAST(CASE WHEN regexp_full_match(rest, '[-+]?[0-9]+(\.[0-9]+)?') THEN rest WHEN from_range THEN part END AS DOUBLE) AS figure
    FROM (FROM ratings UNION ALL FROM sizes)
)
SELECT row_no, rule, CASE WHEN figure BETWEEN lowest AND highest THEN 'PASS' ELSE 'FAIL' END AS status, figure, from_range FROM figures
