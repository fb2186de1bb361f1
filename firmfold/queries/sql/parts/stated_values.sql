-- The candidates with a known id and a value that isn't missing.
SELECT c.* FROM {{numbered_candidates}} c JOIN {{attributes}} USING (sr_no) WHERE NOT {{missing value}}
