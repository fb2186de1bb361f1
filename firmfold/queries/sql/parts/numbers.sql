-- The signed numbers of a text.
list_transform(regexp_extract_all(<it>, '[-+]?[0-9][0-9,]*(\.[0-9]+)?'), lambda token: CAST(replace(token, ',', '') AS DOUBLE))
