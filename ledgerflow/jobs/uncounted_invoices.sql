-- Invoices that reach no project's reserve, with the first reason that applies.
WITH excluded AS (
  SELECT ty.code_id, ty.org_id FROM ref_codes ty JOIN lookups l ON upper(l.lookup_code) = upper(ty.name)
  WHERE ty.kind = 'INVOICE_TYPE' AND l.lookup_type = 'BILL_AR_REV_SOURCE' AND l.language = 'US' AND l.enabled_flag = 'Y'
    AND l.description = 'TYPE' AND l.tag = 'EXCLUDE'
    AND coalesce(l.start_date_active, TIMESTAMP '2025-03-06 00:00:00') <= TIMESTAMP '2025-03-06 00:00:00'
    AND coalesce(l.end_date_active, TIMESTAMP '2025-03-06 00:00:00') >= TIMESTAMP '2025-03-06 00:00:00'),
judged AS (
  SELECT i.*, CASE
    WHEN i.complete_flag IS DISTINCT FROM 'Y' THEN 'INCOMPLETE'
    WHEN NOT EXISTS (SELECT 1 FROM ref_codes s WHERE s.kind = 'INVOICE_SOURCE' AND s.code_id = i.batch_source_id
                     AND s.name <> 'LEGACY AR CONVERSION') THEN 'SOURCE'
    WHEN EXISTS (SELECT 1 FROM excluded e WHERE e.code_id = i.cust_trx_type_id AND e.org_id = i.org_id) THEN 'EXCLUDED_TYPE'
    WHEN NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_number = i.project_number) THEN 'NO_PROJECT'
    WHEN NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_number = i.project_number AND p.org_id = i.org_id) THEN 'OTHER_ORG'
    END AS reason
  FROM invoices i)
SELECT customer_trx_id, reason,
  (SELECT CASE WHEN count(*) = 1 THEN min(p.project_id) END FROM projects p
   WHERE lower(trim(p.project_number)) = lower(trim(j.project_number))) AS likely_project_id,
  CAST(coalesce(list_sum([coalesce(d.amount, 0) FOR d IN distributions IF d.account_class = 'REV']), 0) AS DECIMAL(18,2)) AS amount
FROM judged j WHERE reason IS NOT NULL
