-- Complete invoices, one row per matching source, not legacy and not of an excluded type.
SELECT i.customer_trx_id, i.org_id, i.project_number, s.name AS source_name
FROM invoices i JOIN ref_codes s ON s.kind = 'INVOICE_SOURCE' AND s.code_id = i.batch_source_id
WHERE i.complete_flag = 'Y' AND s.name <> 'LEGACY AR CONVERSION'
  AND NOT EXISTS (
    SELECT 1 FROM ref_codes ty, lookups l
    WHERE ty.kind = 'INVOICE_TYPE' AND ty.code_id = i.cust_trx_type_id AND ty.org_id = i.org_id
      AND l.lookup_type = 'BILL_AR_REV_SOURCE' AND l.language = 'US' AND l.enabled_flag = 'Y'
      AND l.description = 'TYPE' AND l.tag = 'EXCLUDE'
      AND coalesce(l.start_date_active, TIMESTAMP '2025-03-06 00:00:00') <= TIMESTAMP '2025-03-06 00:00:00'
      AND coalesce(l.end_date_active, TIMESTAMP '2025-03-06 00:00:00') >= TIMESTAMP '2025-03-06 00:00:00'
      AND upper(l.lookup_code) = upper(ty.name))
