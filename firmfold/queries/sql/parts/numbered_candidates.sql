-- The candidate rows with their id's number and their trimmed value.
SELECT *, {{id_number id}} AS sr_no, {{trimmed value}} AS text FROM candidate_rows
