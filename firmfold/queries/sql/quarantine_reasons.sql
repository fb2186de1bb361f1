SELECT provider, CASE WHEN c.sr_no IS NULL THEN 'ID must be numeric'
    WHEN NOT coalesce(lower({{trimmed c.ac}}) IN ('atomic', 'composite'), false) THEN 'A/C must be Atomic or Composite'
    WHEN NOT {{sound_cells c}} THEN 'field cannot be empty' WHEN a.sr_no IS NULL THEN 'unknown ID'
    ELSE 'duplicate row for ID' END AS reason, count(*) AS row_count, min(row_id) AS first_row_id
FROM {{numbered_candidates}} c LEFT JOIN {{attributes}} a ON c.sr_no = a.sr_no
WHERE row_id NOT IN (SELECT row_id FROM {{accepted_rows}}) GROUP BY 1, 2
