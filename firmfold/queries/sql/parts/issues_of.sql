-- The row-contract issues of the named rows, for the deliveries in the relation "deliveries".
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, company_name, provider ORDER BY row_id) AS row_pos FROM <it>
), faulted AS (
    SELECT r.*, a.required,
        CASE WHEN NOT coalesce(lower({{trimmed r.ac}}) IN ('atomic', 'composite'), false) THEN 'A/C must be Atomic or Composite'
            WHEN NOT {{sound_cells r}} THEN 'field cannot be empty'
            WHEN a.sr_no IS NULL THEN 'unknown ID' END AS fault
    FROM placed r LEFT JOIN {{attributes}} a ON r.sr_no = a.sr_no WHERE r.sr_no IS NOT NULL
), judged AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY run_id, company_name, provider, sr_no, fault ORDER BY row_pos) > 1 THEN 'duplicate row for ID' END) AS issue
    FROM faulted
), found AS (
    SELECT run_id, company_name, provider, sr_no, row_pos, issue FROM judged WHERE issue IS NOT NULL
    UNION ALL
    SELECT run_id, company_name, provider, sr_no, NULL, 'required value missing' FROM judged
    WHERE issue IS NULL AND required AND {{missing value}}
    UNION ALL
    SELECT run_id, company_name, provider, sr_no, NULL, 'missing row'
    FROM {{per_attribute deliveries}}
    ANTI JOIN (FROM judged WHERE issue IS NULL) USING (run_id, company_name, provider, sr_no)
)
SELECT run_id, company_name, provider, sr_no,
    CAST(row_number() OVER (PARTITION BY run_id, company_name, provider, sr_no ORDER BY row_pos NULLS LAST) AS INT) AS seq,
    CAST(row_pos AS INT) AS row_pos, issue
FROM found
