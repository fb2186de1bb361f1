WITH needs AS (
    SELECT row_no, unnest(CASE column_name WHEN 'website_url' THEN [url, rtrim(url, '/') || '/feed', rtrim(url, '/') || '/rss']
        ELSE [url] END) AS needed
    FROM {{links}} WHERE is_link AND regexp_matches(url, '^https?://')
)
SELECT needed AS url, count(*) AS cells, min(row_no) AS first_row_no
FROM needs WHERE needed NOT IN (SELECT url FROM url_probes) GROUP BY 1
