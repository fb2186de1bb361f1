WITH dated AS (
    SELECT *, list_filter(CAST(list_filter(regexp_extract_all(cell, '[0-9]+'), lambda run: length(run) = 4) AS INT[]),
        lambda y: y BETWEEN 1800 AND 2199) AS years
    FROM {{rule_cells 'incorporation_year', 'recent_funding_rounds', 'event_participation', 'emergency_preparedness', 'case_studies',
        'recent_news', 'layoff_history', 'innovation_roadmap', 'future_projections', 'exit_strategy_history'}}
)
SELECT row_no, rule, CASE WHEN CASE
    WHEN rule = 'exit_strategy_history'
        THEN len(years) = 0 OR list_max(years) <= 2026 OR cell ILIKE '%plan%' OR cell ILIKE '%acquir%' AND list_min(years) <= 2026
    WHEN rule = 'future_projections' THEN list_min(years) > 2026
    WHEN rule = 'innovation_roadmap' THEN list_min(years) >= 2026
    WHEN rule IN ('recent_news', 'layoff_history') THEN years[1] BETWEEN 1900 AND 2026
    ELSE years[1] <= 2026 END THEN 'PASS' ELSE 'FAIL' END AS status, years
FROM dated
