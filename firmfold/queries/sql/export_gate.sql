WITH checked AS {{export_id_set_check}}
SELECT check_name, CAST(n AS BIGINT) AS offenders, n = 0 AS passed FROM (VALUES
    ('has_rows', (SELECT CAST(count(*) = 0 AS INT) FROM export_rows)),
    ('has_companies', (SELECT CAST(count(*) = 0 AS INT) FROM checked)),
    ('numeric_ids', (SELECT count(*) FROM export_rows WHERE {{id_number id}} IS NULL)),
    ('id_count', (SELECT count(*) FROM checked WHERE NOT count_ok)),
    ('id_set', (SELECT count(*) FROM checked WHERE NOT set_ok))
) checks(check_name, n)
