SELECT provider, sr_no, n AS row_count, lengths[n] AS max_length,
    lengths[(n * 50 + 99) // 100] AS p50, lengths[(n * 90 + 99) // 100] AS p90, lengths[(n * 99 + 99) // 100] AS p99
FROM (SELECT provider, sr_no, count(*) AS n, list_sort(list(CAST(length(text) AS INT))) AS lengths FROM {{stated_values}} GROUP BY 1, 2)
