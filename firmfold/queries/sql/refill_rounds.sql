WITH deliveries AS MATERIALIZED (SELECT DISTINCT run_id, company_name, provider FROM candidate_rows),
rows0 AS MATERIALIZED (SELECT *, false AS refilled FROM {{numbered_candidates}}),
issues0 AS MATERIALIZED {{issues_of rows0}},
rows1 AS MATERIALIZED (WITH earlier AS (FROM rows0), earlier_issues AS (FROM issues0) FROM {{retried 'round1'}}),
issues1 AS MATERIALIZED {{issues_of rows1}},
rows2 AS MATERIALIZED (WITH earlier AS (FROM rows1), earlier_issues AS (FROM issues1) FROM {{retried 'round2'}}),
issues2 AS MATERIALIZED {{issues_of rows2}},
rows3 AS MATERIALIZED (WITH earlier AS (FROM rows2), earlier_issues AS (FROM issues2) FROM {{retried 'round3'}}),
events AS (
    SELECT run_id, company_name, provider, 'exists' AS kind FROM deliveries
    UNION ALL SELECT run_id, company_name, provider, 'before 1' FROM issues0
    UNION ALL SELECT run_id, company_name, provider, 'before 2' FROM issues1
    UNION ALL SELECT run_id, company_name, provider, 'before 3' FROM issues2
    UNION ALL SELECT run_id, company_name, provider, 'after' FROM {{issues_of rows3}}
    UNION ALL SELECT run_id, company_name, provider, 'refill' FROM rows3 WHERE refilled
)
SELECT run_id, company_name, provider, count(*) FILTER (kind = 'before 1') AS issues_before,
    count(*) FILTER (kind = 'after') AS issues_after, CAST(max(begun) AS INT) AS rounds, count(*) FILTER (kind = 'refill') AS refilled
FROM events
JOIN (SELECT run_id, company_name, count(DISTINCT kind) FILTER (kind LIKE 'before%') AS begun FROM events GROUP BY 1, 2)
    USING (run_id, company_name)
GROUP BY 1, 2, 3
