-- The strict errors of a chosen value and its trimmed "text", joined to its attribute "a".
CASE WHEN required AND text = '' THEN ['required value is empty'] ELSE {{field_issues text}} END
|| CASE WHEN {{missing value}} THEN ['empty_or_not_found'] ELSE [] END
|| CASE WHEN a.ac = 'Atomic' AND len({{items value}}) > 1 THEN ['atomic_has_multiple_values'] ELSE [] END
