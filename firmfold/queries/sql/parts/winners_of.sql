-- The best of the named rows per company and attribute.
SELECT c.* FROM <it> c JOIN {{attributes}} a USING (sr_no)
QUALIFY row_number() OVER (PARTITION BY company_name, sr_no ORDER BY {{merit_order}}) = 1
