WITH links AS MATERIALIZED (
    SELECT row_no, column_name, url FROM {{links}} WHERE is_link
    UNION ALL
    SELECT row_no, column_name, {{trimmed cell}}
    FROM (FROM sheet_extras SEMI JOIN company_sheet USING (row_no)) UNPIVOT (cell FOR column_name IN (registry_url, press_kit_url))
    WHERE {{populated cell}}
), needs AS (
    SELECT unnest(CASE column_name WHEN 'website_url' THEN [url, rtrim(url, '/') || '/feed', rtrim(url, '/') || '/rss']
        ELSE [url] END) AS url
    FROM links WHERE regexp_matches(url, '^https?://')
), due AS (FROM needs EXCEPT SELECT url FROM url_probes),
grown AS (FROM url_probes UNION ALL FROM extra_probes SEMI JOIN due USING (url))
SELECT row_no, company_id, CAST(count(url) AS INT) AS links, CAST(count(*) FILTER (url IN (FROM due)) AS INT) AS fetched,
    CAST(count(*) FILTER (reachable) AS INT) AS reachable, CAST(count(*) FILTER (redirected) AS INT) AS redirected,
    CAST(count(*) FILTER (timed_out) AS INT) AS timed_out, CAST(count(*) FILTER (restricted) AS INT) AS restricted,
    coalesce(list(column_name ORDER BY column_name) FILTER (broken), []) AS broken_columns,
    coalesce(bool_or(has_feed), false) AS has_feed
FROM (SELECT row_no, company_id FROM company_sheet) LEFT JOIN {{probe_flags grown}} USING (row_no) GROUP BY 1, 2
