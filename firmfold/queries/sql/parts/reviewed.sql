-- The rows of the relation "companies", by their latest review if it is complete and else by the rule from "offered".
WITH picks AS (
    FROM {{parse_review_responses}} WHERE review_id IN (SELECT max(review_id) FROM review_responses GROUP BY company_name)
    QUALIFY row_number() OVER (PARTITION BY review_id, sr_no ORDER BY row_pos) = 1
), complete AS (
    FROM picks QUALIFY count(*) OVER (PARTITION BY review_id) = (SELECT count(*) FROM attribute_specs)
)
SELECT company_name, sr_no, CASE WHEN review_id IS NULL THEN g.category ELSE coalesce(p.category, '') END AS category,
    CASE WHEN review_id IS NULL THEN g.ac ELSE coalesce(p.ac, '') END AS ac,
    CASE WHEN review_id IS NULL THEN g.parameter ELSE coalesce(p.parameter, '') END AS parameter,
    CASE WHEN review_id IS NULL THEN g.value ELSE coalesce(p.value, '') END AS value,
    CASE WHEN review_id IS NULL THEN g.source ELSE coalesce(p.source, '') END AS source,
    CASE WHEN review_id IS NULL THEN 'deterministic' ELSE 'llm' END AS method
FROM {{golden_of offered}} g LEFT JOIN complete p USING (company_name, sr_no)
