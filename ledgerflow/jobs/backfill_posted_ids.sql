-- Ids of the item the import created for each READY row of a cleanly imported batch.
WITH verdict AS (
  SELECT argument1 AS transaction_source, argument2 AS batch_name,
    coalesce(concurrent_request_id > 0, false) AND upper(coalesce(phase, '')) = 'COMPLETE'
      AND upper(coalesce(status, '')) = 'NORMAL' AS ok
  FROM run_requests
  WHERE program = 'TXN_IMPORT'
  QUALIFY request_id = max(request_id) OVER (PARTITION BY argument1, argument2))
SELECT r.orig_transaction_reference,
  (SELECT arg_max(i.expenditure_id, i.expenditure_item_id) FROM expenditure_items i
   WHERE i.transaction_source = r.transaction_source AND i.attribute9 = r.batch_name
     AND i.orig_transaction_reference = CAST(r.orig_transaction_reference AS VARCHAR)) AS expenditure_id,
  (SELECT max(i.expenditure_item_id) FROM expenditure_items i
   WHERE i.transaction_source = r.transaction_source AND i.attribute9 = r.batch_name
     AND i.orig_transaction_reference = CAST(r.orig_transaction_reference AS VARCHAR)) AS expenditure_item_id
FROM interface_rows r JOIN verdict v ON v.transaction_source = r.transaction_source AND v.batch_name = r.batch_name
WHERE r.status = 'READY' AND v.ok
  AND NOT EXISTS (SELECT 1 FROM interface_rows x WHERE x.transaction_source = r.transaction_source
                  AND x.batch_name = r.batch_name AND x.outbound_status_code = 'R')
