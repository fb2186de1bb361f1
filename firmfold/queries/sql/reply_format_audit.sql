WITH counted AS (
    SELECT response_id, count(*) FILTER (value = '') AS blank_values,
        count(*) FILTER (contains(value, '```') OR regexp_matches(value, '\[[^\[\]]*\]\([^()]*\)')) AS markup_values,
        list_sort(list(coalesce({{id_number id}}, -1))) = (SELECT list(sr_no ORDER BY sr_no) FROM {{attributes}}) AS ids_complete
    FROM {{parse_markdown_responses}} GROUP BY response_id
), audited AS (
    SELECT response_id, provider, len(data) AS row_count,
        len(list_filter(string_split(coalesce(body, ''), chr(10)), lambda line: NOT {{blank line}} AND {{trimmed line}} NOT LIKE '|%')) AS stray_lines,
        list_filter(['id', 'category', 'ac', 'parameter', 'value', 'source'], lambda cell, place: len(lines) < 2
            OR NOT list_contains(head, ['id', 'category', 'a/c', 'parameter', 'research output / data', 'source'][place])) AS absent_columns,
        len(list_filter(data, lambda cells: len(cells) <> len(head))) AS ragged_rows,
        coalesce(blank_values, 0) AS blank_values, coalesce(markup_values, 0) AS markup_values, coalesce(ids_complete, false) AS ids_complete
    FROM {{markdown_tables}} LEFT JOIN counted USING (response_id) WHERE error IS NULL
)
SELECT *, ids_complete AND absent_columns = [] AND stray_lines + ragged_rows + blank_values + markup_values = 0 AS conforms FROM audited
