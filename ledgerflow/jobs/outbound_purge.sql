-- Outbound rows left after deleting batches whose latest import failed or that hold a rejected row.
SELECT r.outbound_txn_interface_id, r.orig_transaction_reference, r.batch_name
FROM interface_rows r
WHERE r.outbound_txn_interface_id IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM run_requests q
    WHERE q.program = 'TXN_IMPORT' AND q.argument1 = r.transaction_source AND q.argument2 = r.batch_name
      AND q.request_id = (SELECT max(q2.request_id) FROM run_requests q2 WHERE q2.program = 'TXN_IMPORT'
                          AND q2.argument1 = q.argument1 AND q2.argument2 = q.argument2)
      AND NOT (coalesce(q.concurrent_request_id > 0, false) AND upper(coalesce(q.phase, '')) = 'COMPLETE'
               AND upper(coalesce(q.status, '')) = 'NORMAL'))
  AND NOT EXISTS (
    SELECT 1 FROM interface_rows x
    WHERE x.transaction_source = r.transaction_source AND x.batch_name = r.batch_name AND x.outbound_status_code = 'R')
