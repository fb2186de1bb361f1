-- The candidates of the relation "companies", chosen by review or else by the rule.
WITH offered AS {{numbered_candidates}} SELECT company_name, sr_no, value, source, method FROM {{reviewed}}
