-- The source that a provider's rows carry.
CASE WHEN lower(<it>) IN ('vexlo', 'morqa', 'dunik') THEN lower(<it>) || '_api' ELSE <it> END
