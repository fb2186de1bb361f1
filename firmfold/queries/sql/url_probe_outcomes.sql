WITH links AS (FROM {{links}} WHERE is_link) FROM {{probe_flags url_probes}}
