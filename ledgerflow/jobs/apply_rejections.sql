-- READY rows still in outbound, in batches where a READY row was rejected, as errors with their reason.
SELECT r.orig_transaction_reference, 'ERROR' AS status, r.outbound_status_code AS transaction_status_code,
  r.outbound_rejection_code AS transaction_rejection_code,
  (SELECT CASE WHEN count(*) = 1 THEN max(coalesce(l.meaning, '') || ': ' || coalesce(l.description, '')) END
   FROM lookups l
   WHERE l.lookup_type = 'TRANSACTION REJECTION REASON' AND l.enabled_flag = 'Y'
     AND l.lookup_code = r.outbound_rejection_code
     AND coalesce(CAST(l.start_date_active AS DATE), DATE '2025-03-06') <= DATE '2025-03-06'
     AND coalesce(CAST(l.end_date_active AS DATE), DATE '2025-03-06') >= DATE '2025-03-06') AS status_message
FROM interface_rows r
WHERE r.status = 'READY' AND r.outbound_txn_interface_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM interface_rows x WHERE x.status = 'READY' AND x.outbound_status_code = 'R'
              AND x.transaction_source = r.transaction_source AND x.batch_name = r.batch_name)
