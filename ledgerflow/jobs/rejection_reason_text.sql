SELECT r.orig_transaction_reference,
  (SELECT CASE WHEN count(*) = 1 THEN max(coalesce(l.meaning, '') || ': ' || coalesce(l.description, '')) END
   FROM lookups l
   WHERE l.lookup_type = 'TRANSACTION REJECTION REASON' AND l.enabled_flag = 'Y'
     AND l.lookup_code = r.transaction_rejection_code
     AND coalesce(CAST(l.start_date_active AS DATE), DATE '2025-03-06') <= DATE '2025-03-06'
     AND coalesce(CAST(l.end_date_active AS DATE), DATE '2025-03-06') >= DATE '2025-03-06') AS reason
FROM interface_rows r WHERE r.transaction_rejection_code IS NOT NULL
