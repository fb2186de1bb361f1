WITH judged AS (
    SELECT row_no, column_name AS rule, CASE
        WHEN column_name IN ('name', 'category', 'headquarters_address', 'employee_size', 'pain_points_addressed', 'focus_sectors',
            'offerings_description', 'core_value_proposition', 'key_competitors', 'ceo_name', 'key_leaders', 'sales_motion',
            'remote_policy_details', 'strategic_priorities', 'go_to_market_strategy', 'board_members') THEN populated
        WHEN column_name = 'incorporation_year'
            THEN coalesce(TRY_CAST(regexp_extract(t, '^([0-9]+)(\.[0-9]+)?$', 1) AS INT) BETWEEN 1800 AND 2026, false)
        WHEN column_name = 'overview_text' THEN length(t) >= 10
        WHEN column_name = 'website_url' THEN regexp_matches(t, '^https?://')
        WHEN column_name = 'profitability_status' THEN t IN ('Profitable', 'Break-even', 'Loss-making')
        WHEN column_name IN ('linkedin_url', 'ceo_linkedin_url') THEN NOT populated OR regexp_matches(t, '^https?://')
        WHEN column_name = 'decision_maker_access'
            THEN NOT populated OR {{trimmed regexp_extract(t, '^[^,;]*')}} IN ('High', 'Medium', 'Low')
        WHEN column_name IN ('primary_contact_email', 'contact_person_email')
            THEN NOT populated OR regexp_full_match(t, {{unicode_pattern '[^@\s]+@[^@\s]+\.[^@\s]+'}}) END AS ok
    FROM (SELECT *, coalesce(text, '') AS t FROM {{all_cells}} WHERE is_private)
)
SELECT row_no, rule, CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS status FROM judged WHERE ok IS NOT NULL
