SELECT row_id, unnest({{field_issues text}}) AS issue, company_name, provider, sr_no
FROM {{accepted_rows}} JOIN {{attributes}} USING (sr_no)
