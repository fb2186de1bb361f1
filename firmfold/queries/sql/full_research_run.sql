WITH earlier AS MATERIALIZED (SELECT *, 0 AS run_id, sr_no AS row_id FROM {{collect_provider_payloads}}),
deliveries AS (SELECT 0 AS run_id, * FROM {{calls_due}}),
earlier_issues AS {{issues_of earlier}},
offered AS (SELECT * REPLACE ({{provider_rank provider}} AS row_id) FROM {{retried 'round1'}}),
companies AS {{company_ids deliveries}},
chosen AS {{golden_of offered}}
SELECT company_id, company_name, sr_no, value, source, repaired, valid FROM {{repaired chosen}} JOIN companies USING (company_name)
