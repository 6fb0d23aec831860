-- Per project, the project and invoice revenue of each linked child under the child's own org.
WITH drafts AS (
  SELECT project_id, draft_revenue_num, any_value(items) AS items,
    any_value(CASE WHEN generation_error_flag = 'Y' THEN 'GENERATION ERROR'
       WHEN released_date IS NULL THEN 'UNRELEASED'
       WHEN transfer_status_code = 'P' THEN 'RELEASED'
       WHEN transfer_status_code = 'X' THEN 'REJECTED IN TRANSFER'
       WHEN transfer_status_code = 'T' THEN 'TRANSFERRED'
       WHEN transfer_status_code = 'A' THEN 'ACCEPTED'
       WHEN transfer_status_code = 'R' THEN 'REJECTED'
       ELSE 'RECEIVED' END) AS status
  FROM draft_revenues GROUP BY project_id, draft_revenue_num),
pa AS (
  SELECT project_id, sum(CASE WHEN status IN (SELECT lookup_code FROM lookups WHERE lookup_type = 'INVOICE/REVENUE STATUS'
                                              AND meaning IN ('Released', 'Accepted'))
         THEN (SELECT coalesce(sum(coalesce(i.amount, 0)), 0) FROM unnest(items) AS u(i)) ELSE 0 END) AS revenue
  FROM drafts GROUP BY project_id),
ar AS (
  SELECT i.org_id, i.project_number,
    sum((SELECT coalesce(sum(coalesce(d.amount, 0)), 0) FROM unnest(i.distributions) AS u(d) WHERE d.account_class = 'REV')) AS revenue
  FROM invoices i JOIN ref_codes s ON s.kind = 'INVOICE_SOURCE' AND s.code_id = i.batch_source_id
  WHERE i.complete_flag = 'Y' AND s.name <> 'LEGACY AR CONVERSION' AND i.project_number IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM ref_codes ty, lookups l
      WHERE ty.kind = 'INVOICE_TYPE' AND ty.code_id = i.cust_trx_type_id AND ty.org_id = i.org_id
        AND l.lookup_type = 'BILL_AR_REV_SOURCE' AND l.language = 'US' AND l.enabled_flag = 'Y'
        AND l.description = 'TYPE' AND l.tag = 'EXCLUDE'
        AND coalesce(l.start_date_active, TIMESTAMP '2025-03-06 00:00:00') <= TIMESTAMP '2025-03-06 00:00:00'
        AND coalesce(l.end_date_active, TIMESTAMP '2025-03-06 00:00:00') >= TIMESTAMP '2025-03-06 00:00:00'
        AND upper(l.lookup_code) = upper(ty.name))
  GROUP BY i.org_id, i.project_number)
SELECT p.project_id,
  CAST(coalesce((
    SELECT sum(coalesce((SELECT pa.revenue FROM pa WHERE pa.project_id = c.project_id), 0)
             + coalesce((SELECT ar.revenue FROM ar WHERE ar.org_id = c.org_id AND ar.project_number = c.project_number), 0))
    FROM unnest(p.tasks) AS u(t), projects c
    WHERE t.task_name = 'Sub Project' AND t.task_number = c.project_number), 0) AS DECIMAL(18,2)) AS child_revenue
FROM projects p
