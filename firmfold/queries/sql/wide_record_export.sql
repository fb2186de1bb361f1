SELECT company_id, attribute_values FROM {{exported_records}}
