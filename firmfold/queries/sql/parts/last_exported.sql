-- The export's last row per company and id.
FROM {{named_export}} QUALIFY row_number() OVER (PARTITION BY company_name, sr_no ORDER BY line_no DESC) = 1
