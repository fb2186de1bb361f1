-- The length, pattern and type issues of a trimmed value that is joined to its attribute.
list_filter([
    CASE WHEN length(<it>) < minimum_element THEN 'length<' || minimum_element END,
    CASE WHEN length(<it>) > maximum_element THEN 'length>' || maximum_element END,
    CASE WHEN <it> <> '' AND NOT regexp_matches(<it>, start_pattern) THEN 'regex mismatch' END,
    CASE WHEN <it> <> '' AND wants_integer AND NOT regexp_full_match(<it>, '-?[0-9]+') THEN 'not integer' END,
    CASE WHEN <it> <> '' AND wants_decimal AND NOT regexp_full_match(replace(<it>, ',', ''), '-?[0-9]+(\.[0-9]+)?')
        THEN 'not decimal' END
], lambda found: found IS NOT NULL)
