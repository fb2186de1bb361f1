-- A stored pattern with \w, \d and \s widened to Unicode, first inside brackets and then outside.
replace(replace(replace(replace(
    regexp_replace(regexp_replace(replace(<it>, '[\s\S]', '(?s:.)'),
        '(\[[^\]]*)\\w', '\1\\pL\\pN_', 'g'), '(\[[^\]]*)\\s', '\1\\t-\\r\\x85\\pZ', 'g'),
    '\w', '[\pL\pN_]'), '\s', '[\t-\r\x85\pZ]'), '\S', '[^\t-\r\x85\pZ]'), '\d', '\p{Nd}')
