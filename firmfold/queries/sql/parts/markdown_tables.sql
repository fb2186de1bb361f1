-- Each distinct reply with the cells of its table's lines: all of them, the header's, and those that hold data.
WITH split AS (
    SELECT *, list_transform(
        list_filter(list_transform(string_split(coalesce(body, ''), chr(10)), lambda line: {{trimmed line}}), lambda line: line LIKE '|%'),
        lambda line: list_transform(
            regexp_extract_all('|' || trim(line, '|'), '\|((?:"(?:[^"]|"")*")?[^|]*)', 1),
            lambda cell: {{trimmed CASE WHEN cell LIKE '"%'
                THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')
                ELSE cell END}})) AS lines
    FROM (SELECT DISTINCT * FROM provider_responses)
)
SELECT *, list_transform(lines[1], lambda cell: replace(lower(cell), '  ', ' ')) AS head,
    list_filter(lines[2:], lambda cells: NOT regexp_full_match(array_to_string(cells, ''), '[-:]*')) AS data
FROM split
