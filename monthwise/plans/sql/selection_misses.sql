-- Selected names that no eligible block or procedure has, with the calls that hold them.
WITH catalog AS (
    SELECT p.*, b.block_order, b.block_name
    FROM catalog_procedures p
    JOIN catalog_blocks b ON p.block_id = b.block_id
    WHERE p.active AND b.active
),
pieces AS (
    SELECT DISTINCT request_id, 'block' AS field, lower(trim(unnest(string_split(block_names, '|')), ' ')) AS name
    FROM report_requests
    UNION ALL
    SELECT DISTINCT request_id, 'procedure', lower(trim(unnest(string_split(procedure_names, '|')), ' '))
    FROM report_requests
)
SELECT field, name, count(*) AS requests
FROM pieces
WHERE name <> ''
  AND NOT EXISTS (
      SELECT 1 FROM catalog
      WHERE pieces.name = lower(rtrim(CASE WHEN field = 'block' THEN block_name ELSE procedure_name END, ' '))
  )
GROUP BY field, name
