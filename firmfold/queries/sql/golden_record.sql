WITH companies AS (SELECT DISTINCT company_name FROM candidate_rows), offered AS {{numbered_candidates}}
FROM {{golden_of offered}}
