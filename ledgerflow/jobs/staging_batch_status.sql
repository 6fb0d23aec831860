-- READY rows of batches with an import verdict, after the verdict.
WITH verdict AS (
  SELECT argument1 AS transaction_source, argument2 AS batch_name,
    coalesce(concurrent_request_id > 0, false) AND upper(coalesce(phase, '')) = 'COMPLETE'
      AND upper(coalesce(status, '')) = 'NORMAL' AS ok
  FROM run_requests
  WHERE program = 'TXN_IMPORT'
  QUALIFY request_id = max(request_id) OVER (PARTITION BY argument1, argument2))
SELECT r.orig_transaction_reference,
  CASE WHEN NOT v.ok THEN 'ERROR'
       WHEN NOT EXISTS (SELECT 1 FROM interface_rows x WHERE x.transaction_source = r.transaction_source
                        AND x.batch_name = r.batch_name AND x.outbound_status_code = 'R') THEN 'CREATED'
       ELSE r.status END AS status,
  CASE WHEN v.ok AND NOT EXISTS (SELECT 1 FROM interface_rows x WHERE x.transaction_source = r.transaction_source
                                 AND x.batch_name = r.batch_name AND x.outbound_status_code = 'R') THEN 'S'
       ELSE r.transaction_status_code END AS transaction_status_code,
  CASE WHEN NOT v.ok THEN 'Import failed'
       WHEN NOT EXISTS (SELECT 1 FROM interface_rows x WHERE x.transaction_source = r.transaction_source
                        AND x.batch_name = r.batch_name AND x.outbound_status_code = 'R') THEN NULL
       ELSE r.status_message END AS status_message
FROM interface_rows r JOIN verdict v ON v.transaction_source = r.transaction_source AND v.batch_name = r.batch_name
WHERE r.status = 'READY'
