-- Whether retries go to a provider.
lower({{trimmed <it>}}) IN ('vexlo', 'morqa', 'dunik')
