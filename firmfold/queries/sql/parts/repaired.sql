-- The named golden rows after their repair, with whether each is then valid.
WITH marked AS (
    SELECT g.*, a.category AS own_category, a.ac AS own_ac, a.parameter AS own_parameter, a.required, given,
        asked IS NOT NULL AND (NOT {{sound_cells g}} OR a.required AND {{missing g.value}}) AS repaired
    FROM <it> g JOIN {{attributes}} a USING (sr_no)
    LEFT JOIN (FROM {{answers_of 'consolidate'}} WHERE asked = 'vexlo') USING (company_name, sr_no)
), mended AS (
    SELECT company_name, sr_no, category, ac, parameter, value, source, repaired, required FROM marked WHERE NOT repaired
    UNION ALL
    SELECT company_name, sr_no, own_category, own_ac, own_parameter, coalesce(nullif(given, ''), 'Not Found'), 'vexlo_api', true, required
    FROM marked WHERE repaired
)
SELECT * EXCLUDE (required), {{sound_cells mended}} AND NOT (required AND {{missing value}}) AS valid FROM mended
