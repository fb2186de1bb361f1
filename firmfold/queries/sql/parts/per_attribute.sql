-- Each row of the named relation once per attribute.
SELECT *, unnest((SELECT list(CAST(sr_no AS BIGINT)) FROM attribute_specs)) AS sr_no FROM <it>
