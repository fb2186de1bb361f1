-- The flags of each link in the relation "links", by its latest probe in the named relation.
WITH newest AS (FROM <it> QUALIFY row_number() OVER (PARTITION BY url ORDER BY probed_at DESC, probe_id DESC) = 1),
up AS (SELECT url FROM newest WHERE status = 200)
SELECT row_no, column_name, url, coalesce(status = 200, false) AS reachable,
    coalesce(probe_id IS NULL OR status IN (401, 403, 404) OR error <> '', false) AS broken,
    coalesce(status = 200 AND final_url <> '' AND final_url <> url, false) AS redirected,
    coalesce(error = 'network' OR probe_id IS NULL AND regexp_matches(url, '^https?://'), false) AS timed_out,
    coalesce(regexp_matches(lower(body), 'private|login|suspended|terminated'), false) AS restricted,
    coalesce(status = 200 AND column_name = 'website_url'
        AND (rtrim(url, '/') || '/feed' IN (FROM up) OR rtrim(url, '/') || '/rss' IN (FROM up)), false) AS has_feed
FROM links LEFT JOIN newest USING (url)
