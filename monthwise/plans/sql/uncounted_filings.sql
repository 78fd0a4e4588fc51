-- Every stored transaction the whole-history report cannot count, with the first reason.
SELECT * FROM (
    SELECT f.txn_id, f.procedure_id, f.occurred_at,
           CASE WHEN f.active IS NOT TRUE THEN 'inactive_row'
                WHEN f.occurred_at IS NULL THEN 'no_time'
                WHEN p.procedure_id IS NULL THEN 'no_procedure'
                WHEN p.active IS NOT TRUE THEN 'inactive_procedure'
                WHEN b.block_id IS NULL THEN 'no_block'
                WHEN b.active IS NOT TRUE THEN 'inactive_block'
                WHEN p.enabled_on IS NOT NULL AND last_day(f.occurred_at) < p.enabled_on THEN 'before_enablement'
           END AS reason
    FROM filings f
    LEFT JOIN catalog_procedures p ON p.procedure_id = f.procedure_id
    LEFT JOIN catalog_blocks b ON b.block_id = p.block_id
)
WHERE reason IS NOT NULL
