WITH ranked AS (
    SELECT c.*, CAST(date_trunc('month', generated_at) AS DATE) AS month,
        row_number() OVER (PARTITION BY company_name, sr_no ORDER BY {{merit_order}}) AS place
    FROM {{numbered_candidates}} c JOIN {{attributes}} a USING (sr_no)
), history AS (
    SELECT *, min(place) OVER (PARTITION BY company_name, sr_no ORDER BY month) AS best_so_far FROM ranked
)
SELECT company_name, sr_no, row_id, value, source,
    CAST(count(DISTINCT best_so_far) OVER (PARTITION BY company_name, sr_no) AS INT) AS versions, month AS changed_in
FROM history QUALIFY place = 1
