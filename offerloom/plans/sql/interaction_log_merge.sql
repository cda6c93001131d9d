WITH incoming AS (SELECT * EXCLUDE line_id FROM ($crm_export_ingest)),
logged AS (SELECT * EXCLUDE recorded_at FROM product_interactions),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM logged)
SELECT *, if(interaction_id IN (SELECT interaction_id FROM logged), 'updated', 'inserted')
    AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM logged ANTI JOIN changed USING (interaction_id)
