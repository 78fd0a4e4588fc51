-- Trimmed pieces of each logged call's block and procedure selections, numbered from 1.
WITH fields AS (
    SELECT request_id, 'block' AS field, block_names AS selection FROM report_requests
    UNION ALL
    SELECT request_id, 'procedure' AS field, procedure_names AS selection FROM report_requests
),
split AS (
    SELECT request_id, field, string_split(selection, '|') AS pieces
    FROM fields
    WHERE selection IS NOT NULL AND trim(selection, ' ') <> ''
)
SELECT request_id, field, CAST(i AS INTEGER) AS position, trim(pieces[i], ' ') AS token
FROM split, range(1, len(pieces) + 1) t(i)
