SELECT coalesce(company_name, '') AS company_name, coalesce(id, '') AS id, coalesce(category, '') AS category,
    coalesce(ac, '') AS ac, coalesce(parameter, '') AS parameter, coalesce(value, '') AS value, coalesce(source, '') AS source
FROM export_rows
