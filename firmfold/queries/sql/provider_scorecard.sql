WITH offered AS MATERIALIZED {{numbered_candidates}},
sole AS (SELECT min(row_id) AS row_id FROM {{stated_values}} GROUP BY company_name, sr_no HAVING count(DISTINCT provider) = 1)
SELECT provider, a.category, count(*) AS row_count, count(*) FILTER ({{missing value}}) AS missing_count,
    missing_count / row_count AS missing_share,
    count(*) FILTER (NOT {{missing value}} AND row_id IN (SELECT row_id FROM {{winners_of offered}})) AS wins,
    count(*) FILTER (row_id IN (FROM sole)) AS sole_answers
FROM offered JOIN {{attributes}} a USING (sr_no) GROUP BY 1, 2
