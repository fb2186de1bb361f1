-- Every distinct write of a payload file, with its fields and whether it is readable and current.
SELECT file_id, path, written_at, content, document, file_id = max(file_id) OVER (PARTITION BY path) AS is_current,
    coalesce(json_type(document) = 'OBJECT', false) AS readable,
    coalesce({{trimmed json_extract_string(document, '$.company_name')}}, '') AS company_name,
    coalesce({{trimmed json_extract_string(document, '$.provider')}}, '') AS provider,
    make_timestamp(epoch_us(TRY_CAST(json_extract_string(document, '$.generated_at') AS TIMESTAMPTZ))) AS generated_at,
    coalesce(json_extract(document, '$.rows[*]'), []) AS elements
FROM (SELECT *, TRY_CAST(content AS JSON) AS document FROM (SELECT DISTINCT * FROM payload_files))
