WITH selected AS (
    SELECT row_no, 'leadership' AS rule, regexp_full_match(ceo_name, {{unicode_pattern '[A-Za-z\s.''-]+'}})
        AND regexp_full_match(ceo_linkedin_url, 'https?://(www\.)?pronet\.example/in/[A-Za-z0-9_-]+/?') AS met
    FROM company_sheet WHERE recent_news LIKE '%2025%' AND {{populated ceo_name}} AND {{populated ceo_linkedin_url}}
    UNION ALL SELECT row_no, 'funding', true FROM company_sheet WHERE recent_funding_rounds LIKE '%2025%' AND {{populated valuation}}
    UNION ALL SELECT row_no, 'launch', true FROM company_sheet
    WHERE recent_news LIKE '%2025%' AND (product_pipeline LIKE '%2025%' OR innovation_roadmap LIKE '%2025%')
    UNION ALL SELECT row_no, 'exit', {{populated name}} FROM company_sheet
    WHERE exit_strategy_history LIKE '%2025%' AND (exit_strategy_history ILIKE '%acquir%' OR exit_strategy_history ILIKE '%ipo%')
)
SELECT row_no, rule, CASE WHEN met AND sufficient THEN 'PASS' ELSE 'FAIL' END AS status
FROM selected JOIN {{record_coverage}} USING (row_no)
