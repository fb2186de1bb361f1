-- A text without outer Unicode white space.
regexp_replace(<it>, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')
