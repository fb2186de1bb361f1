WITH companies AS (SELECT DISTINCT company_name FROM candidate_rows) FROM {{reviewed_candidates}}
