WITH held AS (
    SELECT company_name, list_sort(list(DISTINCT sr_no)) AS ids, (SELECT list(sr_no ORDER BY sr_no) FROM {{attributes}}) AS due
    FROM {{named_export}} WHERE sr_no IS NOT NULL GROUP BY 1
)
SELECT company_name, len(ids) AS id_count, len(ids) = len(due) AS count_ok, ids = due AS set_ok,
    list_filter(due, lambda n: NOT list_contains(ids, n))[:10] AS missing_ids,
    list_filter(ids, lambda n: NOT list_contains(due, n))[:10] AS extra_ids
FROM held
