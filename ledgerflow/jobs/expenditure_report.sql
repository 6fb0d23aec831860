-- The 28-column report of selected projects and their children, items dated 2023-01-01 to 2025-03-06,
-- rows equal in all 28 columns once.
WITH unit AS (
  SELECT code_id AS org_id, min(code) AS unit_short_name
  FROM ref_codes WHERE kind = 'OPERATING_UNIT' GROUP BY code_id),
items AS (
  SELECT * FROM expenditure_items
  WHERE CAST(expenditure_item_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-03-06'
  QUALIFY row_number() OVER (PARTITION BY expenditure_item_id) = 1),
selected AS (
  SELECT p.project_id, p.project_number FROM projects p JOIN unit u ON u.org_id = p.org_id
  WHERE p.project_number IS NOT NULL AND p.project_type IS NOT NULL AND u.unit_short_name IS NOT NULL),
scope AS (
  SELECT project_id FROM selected
  UNION
  SELECT c.project_id FROM projects c JOIN unit u ON u.org_id = c.org_id
  WHERE u.unit_short_name IS NOT NULL AND c.parent_project_number IN (
    SELECT s.project_number FROM selected s WHERE EXISTS (SELECT 1 FROM items i WHERE i.project_id = s.project_id))),
acct AS (
  SELECT code_combination_id,
    concat_ws('-', coalesce(segment1, ''), coalesce(segment2, ''), coalesce(segment3, ''), coalesce(segment4, ''),
              coalesce(segment5, ''), coalesce(segment6, ''), coalesce(segment7, ''), coalesce(segment8, ''),
              coalesce(segment9, ''), coalesce(segment10, ''), coalesce(segment11, '')) AS s
  FROM gl_accounts),
lines AS (
  SELECT i.*, x.l AS l FROM items i CROSS JOIN unnest(i.cost_lines) AS x(l)
  WHERE i.project_id IN (SELECT project_id FROM scope))
SELECT DISTINCT
  n.expenditure_item_id,
  p.project_number,
  p.gl_project_segment,
  p.parent_project_number,
  (SELECT CASE WHEN count(*) = 1 THEN max(c.class_code) END FROM unnest(p.classes) AS y(c)
   WHERE c.class_category = 'Product Line') AS product_line,
  (SELECT CASE WHEN count(*) = 1 THEN max(t.task_number) END FROM projects q, unnest(q.tasks) AS y(t)
   WHERE t.task_id = n.task_id) AS task_number,
  n.expenditure_item_date,
  n.expenditure_type,
  n.transaction_source,
  n.quantity,
  (SELECT CASE WHEN count(*) = 1 THEN max(r.name) END FROM ref_codes r WHERE r.kind = 'JOB' AND r.code_id = n.job_id)
    AS job_name,
  n.raw_cost_rate,
  CASE WHEN n.system_linkage_function IN ('ST', 'OT', 'PJ')
       THEN (SELECT CASE WHEN count(*) = 1 THEN max(e.full_name) END FROM people e
             WHERE e.person_id = n.incurred_by_person_id)
       ELSE (SELECT CASE WHEN count(*) = 1 THEN max(r.name) END FROM ref_codes r
             WHERE r.kind = 'SUPPLIER' AND r.code_id = n.vendor_id) END AS supplier_name,
  n.attribute6 AS misc_credit_account,
  n.l.denom_currency_code AS currency,
  n.l.burdened_cost AS cost_amount,
  n.acct_currency_code AS accounted_currency,
  n.acct_burdened_cost AS accounted_cost,
  CASE WHEN n.transaction_source IN ('PO RECEIPT', 'PO RECEIPT PRICE ADJ', 'PO RECEIPT NRTAX',
         'PO RECEIPT NRTAX PRICE ADJ', 'CSE_PO_RECEIPT', 'CSE_PO_RECEIPT_DEPR', 'CSE_INV_PO',
         'CSE_INV_WITH_ACCOUNTS', 'CSE_INV_WITHOUT_ACCOUNTS')
       THEN (SELECT CASE WHEN count(*) = 1 THEN max(r.code) END FROM ref_codes r
             WHERE r.kind = 'PO_HEADER' AND r.code_id = TRY_CAST(n.l.system_reference2 AS BIGINT)) END AS po_number,
  (SELECT CASE WHEN count(*) = 1 THEN max(CAST(r.code AS VARCHAR)) END FROM ref_codes r
   WHERE r.kind = 'PO_LINE' AND r.code_id = n.po_line_id) AS po_line_number,
  (SELECT CASE WHEN count(*) = 1 THEN max(r.code) END FROM ref_codes r
   WHERE r.kind = 'WIP_RESOURCE' AND r.code_id = n.wip_resource_id) AS wip_resource,
  (SELECT CASE WHEN count(*) = 1 THEN max(r.code) END FROM ref_codes r
   WHERE r.kind = 'INVENTORY_ITEM' AND r.code_id = n.inventory_item_id AND r.org_id = n.org_id) AS item_number,
  (SELECT CASE WHEN count(*) = 1 THEN max(k.description) END FROM lookups k
   WHERE k.lookup_type = 'COST DIST REJECTION CODE' AND k.language = 'US' AND k.enabled_flag = 'Y'
     AND k.lookup_code = n.cost_dist_rejection_code
     AND coalesce(CAST(k.start_date_active AS DATE), DATE '2025-03-06') <= DATE '2025-03-06'
     AND coalesce(CAST(k.end_date_active AS DATE), DATE '2025-03-06') >= DATE '2025-03-06') AS cost_dist_rejection_code,
  n.cost_distributed_flag,
  n.l.gl_period_name AS gl_period_name,
  (SELECT CASE WHEN count(*) = 1 THEN max(a.s) END FROM acct a WHERE a.code_combination_id = n.l.dr_code_combination_id)
    AS debit_code_combination,
  (SELECT CASE WHEN count(*) = 1 THEN max(a.s) END FROM acct a WHERE a.code_combination_id = n.l.cr_code_combination_id)
    AS credit_code_combination,
  n.orig_transaction_reference
FROM lines n LEFT JOIN projects p ON p.project_id = n.project_id
