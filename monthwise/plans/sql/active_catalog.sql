-- Active procedures joined to their active blocks.
SELECT p.procedure_id, p.block_id, p.procedure_name, p.procedure_order, p.enabled_on,
       b.block_name, b.block_order
FROM catalog_procedures p
JOIN catalog_blocks b ON p.block_id = b.block_id
WHERE p.active AND b.active
