WITH winners AS (
    SELECT row_no, CAST(date_trunc('month', exported_at) AS TIMESTAMP) AS month,
        min(month) OVER (PARTITION BY company_id) AS first_month
    FROM company_sheet QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY month DESC, row_no DESC) = 1
)
SELECT company_id, coalesce({{trimmed name}}, '') AS source_company_name, list(coalesce(cell, '') ORDER BY sr_no) AS attribute_values,
    first_month AS created_at, month AS updated_at
FROM {{attribute_cells}} JOIN winners USING (row_no) GROUP BY 1, 2, 4, 5
