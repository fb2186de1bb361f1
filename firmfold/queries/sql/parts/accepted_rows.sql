-- The first sound row per delivery and attribute.
SELECT c.* FROM {{numbered_candidates}} c JOIN {{attributes}} a USING (sr_no)
WHERE {{sound_cells c}}
QUALIFY row_number() OVER (PARTITION BY run_id, company_name, provider, sr_no ORDER BY row_id) = 1
