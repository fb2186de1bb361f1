SELECT response_id, CAST(row_pos AS INT) AS row_pos, company_name, provider,
    coalesce(cells[list_position(head, 'id')], '') AS id,
    coalesce(cells[list_position(head, 'category')], '') AS category,
    coalesce(cells[list_position(head, 'a/c')], '') AS ac,
    coalesce(cells[list_position(head, 'parameter')], '') AS parameter,
    coalesce(cells[list_position(head, 'research output / data')], '') AS value,
    coalesce(cells[list_position(head, 'source')], '') AS source
FROM (
    SELECT response_id, company_name, provider, head, unnest(data) AS cells, generate_subscripts(data, 1) AS row_pos FROM {{markdown_tables}}
)
