-- Whether a pattern compiles.
TRY(regexp_matches('', <it>)) IS NOT NULL
