-- Each listed company with each provider.
SELECT company_name, unnest(['vexlo', 'morqa', 'dunik']) AS provider
FROM (SELECT DISTINCT company_name FROM company_list WHERE company_name IS NOT NULL)
