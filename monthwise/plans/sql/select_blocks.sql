-- Active catalog rows whose block name is in the selection ' Salud | ADUANAS ||Nope'.
SELECT p.procedure_id, p.block_id, p.procedure_name, p.procedure_order, p.enabled_on,
       b.block_name, b.block_order
FROM catalog_procedures p
JOIN catalog_blocks b ON p.block_id = b.block_id
WHERE p.active AND b.active
  AND lower(rtrim(b.block_name, ' ')) IN (
      SELECT lower(trim(unnest(string_split(' Salud | ADUANAS ||Nope', '|')), ' ')))
