WITH names AS (SELECT DISTINCT lower({{trimmed name}}) AS name FROM company_sheet WHERE {{populated name}} AND NOT {{missing name}}),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substring(name, unnest(range(1, length(name) - 1)), 3) AS gram FROM names)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
