WITH deliveries AS MATERIALIZED (SELECT 0 AS run_id, * FROM {{calls_due}}),
rows0 AS MATERIALIZED (SELECT *, 0 AS run_id, sr_no AS row_id FROM {{collect_provider_payloads}}),
issues0 AS MATERIALIZED {{issues_of rows0}},
rows1 AS MATERIALIZED (WITH earlier AS (FROM rows0), earlier_issues AS (FROM issues0) FROM {{retried 'round1'}}),
issues1 AS MATERIALIZED {{issues_of rows1}},
rows2 AS MATERIALIZED (WITH earlier AS (FROM rows1), earlier_issues AS (FROM issues1) FROM {{retried 'round2'}}),
issues2 AS MATERIALIZED {{issues_of rows2}},
rows3 AS MATERIALIZED (WITH earlier AS (FROM rows2), earlier_issues AS (FROM issues2) FROM {{retried 'round3'}}),
issues3 AS MATERIALIZED {{issues_of rows3}},
issues AS MATERIALIZED (
    SELECT 1 AS round_no, * FROM issues0 UNION ALL SELECT 2, * FROM issues1
    UNION ALL SELECT 3, * FROM issues2 UNION ALL SELECT 4, * FROM issues3
), counts AS (SELECT round_no, company_name, provider, count(*) AS n FROM issues GROUP BY ALL),
answered AS (SELECT DISTINCT stage, company_name, provider, CAST(sr_no AS BIGINT) AS sr_no, true AS given FROM refill_answers),
asked AS (
    SELECT round_no, company_name, provider, list(sr_no ORDER BY sr_no) AS failing_ids,
        coalesce(list(sr_no ORDER BY sr_no) FILTER (given IS NULL), []) AS unanswered_ids, count(given) = 0 AS outage
    FROM (SELECT DISTINCT round_no, 'round' || round_no AS stage, company_name, sr_no FROM issues WHERE round_no <= 3)
    JOIN deliveries USING (company_name) LEFT JOIN answered USING (stage, company_name, provider, sr_no)
    GROUP BY 1, 2, 3
)
SELECT asked.*, coalesce(earlier.n, 0) AS issues_before, coalesce(later.n, 0) AS issues_after
FROM asked LEFT JOIN counts earlier USING (round_no, company_name, provider)
LEFT JOIN (SELECT * REPLACE (round_no - 1 AS round_no) FROM counts) later USING (round_no, company_name, provider)
