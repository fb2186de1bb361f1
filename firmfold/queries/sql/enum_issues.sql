WITH closed AS (
    SELECT sr_no, ac AS kind, list_transform(string_split(bare_pattern[3:-3], '|'), lambda m: {{trimmed m}}) AS members
    FROM {{attributes}} WHERE regexp_full_match(bare_pattern, '\^\([^)]*\)\$')
), tested AS (
    SELECT row_id, sr_no, members, CASE kind WHEN 'Composite' THEN {{items value}} ELSE [text] END AS texts
    FROM {{accepted_rows}} JOIN closed USING (sr_no) WHERE NOT {{missing value}}
)
SELECT row_id, CAST(item_no AS INT) AS item_no, sr_no, item
FROM (SELECT *, unnest(texts) AS item, generate_subscripts(texts, 1) AS item_no FROM tested)
WHERE NOT list_contains(members, item)
