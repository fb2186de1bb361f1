WITH named AS (
    SELECT company_name, sr_no, lower(unnest({{items value}})) AS item
    FROM {{stated_values}} JOIN {{attributes}} a USING (sr_no) WHERE a.ac = 'Composite'
)
SELECT sr_no, CAST(row_number() OVER (PARTITION BY sr_no ORDER BY companies DESC, item) AS INT) AS place, item, companies
FROM (SELECT sr_no, item, count(DISTINCT company_name) AS companies FROM named WHERE NOT {{missing item}} GROUP BY 1, 2)
QUALIFY place <= 10
