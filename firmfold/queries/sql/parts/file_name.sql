-- The JSON file name of a text.
trim(regexp_replace(<it>, '[^\pL\pN_-]', '_', 'g'), '_') || '.json'
