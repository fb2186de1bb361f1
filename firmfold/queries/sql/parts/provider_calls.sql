-- The calls of a whole run with their recorded outcomes: provider_call_journal without the requests' wording.
WITH earlier AS MATERIALIZED (SELECT *, 0 AS run_id, sr_no AS row_id FROM {{collect_provider_payloads}}),
deliveries AS (SELECT 0 AS run_id, * FROM {{calls_due}}),
earlier_issues AS MATERIALIZED {{issues_of earlier}},
offered AS (SELECT * REPLACE ({{provider_rank provider}} AS row_id) FROM {{retried 'round1'}}),
companies AS {{company_ids deliveries}},
profiles AS MATERIALIZED (
    FROM deliveries LEFT JOIN provider_responses USING (company_name, provider)
    QUALIFY row_number() OVER (PARTITION BY company_name, provider ORDER BY response_id DESC) = 1
), parsed AS MATERIALIZED (
    SELECT 0 AS run_id, company_name, provider, sr_no, p.category, p.ac, p.parameter, value, 's' AS source, row_pos AS row_id
    FROM {{parse_markdown_responses}} p JOIN {{attributes}} ON sr_no = {{id_number id}} SEMI JOIN profiles USING (response_id)
), asked AS (
    SELECT company_name, provider, 'collect' AS stage, sr_no FROM {{issues_of parsed}}
    SEMI JOIN (FROM profiles WHERE response_id IS NOT NULL AND error IS NULL) USING (company_name, provider)
    UNION SELECT company_name, d.provider, 'round1', sr_no FROM earlier_issues JOIN deliveries d USING (company_name)
    UNION SELECT company_name, 'vexlo', 'consolidate', sr_no FROM {{golden_of offered}} g
    JOIN {{attributes}} a USING (sr_no) WHERE NOT {{sound_cells g}} OR a.required AND {{missing g.value}}
)
SELECT company_name, provider, 'profile', 0,
    CASE WHEN response_id IS NULL THEN 'unanswered' WHEN error IS NULL THEN 'answered' ELSE 'error' END,
    response_id, CASE WHEN error IS NULL THEN body END
FROM profiles UNION ALL
SELECT company_name, provider, stage, sr_no, IF(count(answer_id) = 0, 'unanswered', 'answered'),
    max(answer_id), arg_max_null(answer, answer_id)
FROM asked LEFT JOIN (SELECT * REPLACE (CAST(sr_no AS BIGINT) AS sr_no) FROM refill_answers)
    USING (company_name, provider, stage, sr_no)
GROUP BY 1, 2, 3, 4
