-- The last answer of a stage per company, provider and attribute, as given and cleaned.
SELECT company_name, provider AS asked, CAST(sr_no AS BIGINT) AS sr_no, {{trimmed answer}} AS given,
    coalesce(nullif(CASE WHEN starts_with(given, '```')
        THEN {{trimmed regexp_replace(regexp_replace(trim(given, '`'), 'text', ''), 'json', '')}}
        ELSE given END, ''), 'Not Found') AS cleaned
FROM refill_answers WHERE stage = <it>
QUALIFY row_number() OVER (PARTITION BY company_name, provider, CAST(sr_no AS BIGINT) ORDER BY answer_id DESC) = 1
