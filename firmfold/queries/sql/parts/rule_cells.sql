-- The populated cells of the listed columns, with their numbers.
SELECT row_no, column_name AS rule, cell, text, {{numbers cell}} AS numbers, numbers[1] AS n
FROM {{all_cells}} WHERE populated AND column_name IN (<it>)
