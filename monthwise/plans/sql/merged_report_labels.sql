-- Label sets shared by two or more eligible procedures.
SELECT b.block_order, min(b.block_name) AS block_name, p.procedure_order, min(p.procedure_name) AS procedure_name,
       count(*) AS procedures, list_sort(list(p.procedure_id)) AS procedure_ids
FROM catalog_procedures p
JOIN catalog_blocks b ON p.block_id = b.block_id
WHERE p.active AND b.active
GROUP BY b.block_order, lower(rtrim(b.block_name, ' ')), p.procedure_order, lower(rtrim(p.procedure_name, ' '))
HAVING count(*) >= 2
