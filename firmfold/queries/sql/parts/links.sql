-- The URL of each populated attribute cell.
SELECT row_no, column_name, CASE WHEN column_name = 'twitter_handle' AND text NOT LIKE 'http%'
    THEN 'https://chirp.example/' || ltrim(text, '@') ELSE text END AS url,
    column_name IN ('logo_url', 'website_url', 'linkedin_url', 'twitter_handle', 'facebook_url', 'instagram_url',
        'marketing_video_url') AS is_link
FROM {{attribute_cells}} WHERE populated
