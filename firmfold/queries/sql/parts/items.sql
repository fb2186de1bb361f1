-- The trimmed, non-blank pieces between semicolons.
list_filter(list_transform(string_split(<it>, ';'), lambda piece: {{trimmed piece}}), lambda piece: piece <> '')
