-- Outcomes with every project after the first failed one (in id order) halted.
WITH unit AS (
  SELECT code_id AS org_id, min(code) AS unit_short_name
  FROM ref_codes WHERE kind = 'OPERATING_UNIT' GROUP BY code_id),
eligible AS (
  SELECT p.project_id, p.project_number, p.org_id, p.tasks
  FROM projects p JOIN unit u ON u.org_id = p.org_id
  WHERE p.project_status_code = 'APPROVED' AND p.template_flag = 'N'
    AND p.project_number IS NOT NULL AND p.project_type IS NOT NULL AND u.unit_short_name IS NOT NULL
    AND EXISTS (SELECT 1 FROM ref_codes t WHERE t.kind = 'PROJECT_TYPE' AND t.code = p.project_type AND t.org_id = p.org_id)
    AND EXISTS (
      SELECT 1 FROM lookups l
      WHERE l.lookup_type = 'WARRANTY_PRJ_TYPES' AND l.enabled_flag = 'Y' AND l.meaning = p.project_type
        AND coalesce(l.start_date_active, TIMESTAMP '2025-03-06 00:00:00') <= TIMESTAMP '2025-03-06 00:00:00'
        AND coalesce(l.end_date_active, TIMESTAMP '2025-03-06 00:00:00') >= TIMESTAMP '2025-03-06 00:00:00'
        AND regexp_extract_all(l.lookup_code, '[^_|]+')[1] = u.unit_short_name)),
task AS (
  SELECT e.*,
    (SELECT CASE WHEN count(*) = 1 THEN max(t.task_id) END
     FROM unnest(e.tasks) AS x(t) WHERE t.task_number = '14001-WCP') AS task_id
  FROM eligible e),
drafts AS (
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
         THEN (SELECT coalesce(sum(coalesce(i.amount, 0)), 0) FROM unnest(items) AS x(i)) ELSE 0 END) AS revenue
  FROM drafts GROUP BY project_id),
ar AS (
  SELECT i.org_id, i.project_number,
    sum((SELECT coalesce(sum(coalesce(d.amount, 0)), 0) FROM unnest(i.distributions) AS x(d) WHERE d.account_class = 'REV')) AS revenue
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
  GROUP BY i.org_id, i.project_number),
created AS (
  SELECT org_id, project_id, task_id,
    round(sum(CASE WHEN attribute10 IS NULL THEN 0
                   WHEN regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN CAST(trim(attribute10) AS DECIMAL(28,10)) ELSE 0 END), 2) AS posted,
    bool_or(attribute10 IS NOT NULL
            AND NOT regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad
  FROM interface_rows
  WHERE status = 'CREATED' AND expenditure_type = 'Reserve' AND transaction_source = 'Warranty Provision'
  GROUP BY org_id, project_id, task_id),
manual AS (
  SELECT org_id, project_id, task_id, round(sum(coalesce(raw_cost, 0)), 2) AS manual
  FROM (SELECT DISTINCT i.expenditure_item_id, i.org_id, i.project_id, i.task_id, i.raw_cost
        FROM expenditure_items i
        WHERE i.expenditure_type = 'Reserve' AND i.transaction_source = 'Warranty Provision'
          AND coalesce(i.attribute1, 'X') <> (SELECT p.project_number FROM projects p WHERE p.project_id = i.project_id))
  GROUP BY org_id, project_id, task_id),
measures AS (
  SELECT k.project_id, k.project_number, k.org_id, k.task_id,
    CAST(coalesce((SELECT sum(coalesce(l.raw_cost, 0)) FROM budget_versions v, unnest(v.lines) AS x(l)
      WHERE v.project_id = k.project_id AND l.task_id = k.task_id
        AND v.budget_type_code = 'AC' AND v.budget_status_code = 'B'
        AND v.version_number = (SELECT max(w.version_number) FROM budget_versions w
          WHERE w.project_id = v.project_id AND w.budget_type_code = 'AC' AND w.budget_status_code = 'B')), 0)
      AS DECIMAL(18,2)) AS c,
    CAST(coalesce((SELECT sum(coalesce(v.revenue, 0)) FROM budget_versions v
      WHERE v.project_id = k.project_id AND v.budget_type_code = 'AR' AND v.budget_status_code = 'B'
        AND v.version_number = (SELECT max(w.version_number) FROM budget_versions w
          WHERE w.project_id = v.project_id AND w.budget_type_code = 'AR' AND w.budget_status_code = 'B')), 0)
      AS DECIMAL(18,2)) AS b,
    CAST(coalesce((SELECT pa.revenue FROM pa WHERE pa.project_id = k.project_id), 0) AS DECIMAL(18,2)) AS pa,
    CAST(coalesce((SELECT ar.revenue FROM ar WHERE ar.org_id = k.org_id AND ar.project_number = k.project_number), 0)
      AS DECIMAL(18,2)) AS ar,
    CAST(coalesce((
      SELECT sum(coalesce((SELECT pa.revenue FROM pa WHERE pa.project_id = ch.project_id), 0)
               + coalesce((SELECT ar.revenue FROM ar WHERE ar.org_id = ch.org_id AND ar.project_number = ch.project_number), 0))
      FROM projects par, unnest(par.tasks) AS x(t), projects ch
      WHERE par.project_id = k.project_id AND t.task_name = 'Sub Project' AND t.task_number = ch.project_number), 0)
      AS DECIMAL(18,2)) AS child,
    coalesce((SELECT bool_or(cr.bad) FROM created cr
              WHERE cr.org_id = k.org_id AND cr.project_id = k.project_id AND cr.task_id = k.task_id), false) AS bad,
    CAST(coalesce((SELECT sum(cr.posted) FROM created cr
              WHERE cr.org_id = k.org_id AND cr.project_id = k.project_id AND cr.task_id = k.task_id), 0)
       + coalesce((SELECT sum(m.manual) FROM manual m
              WHERE m.org_id = k.org_id AND m.project_id = k.project_id AND m.task_id = k.task_id), 0)
      AS DECIMAL(18,2)) AS a
  FROM task k),
cents AS (
  SELECT *, CAST(pa + ar + child AS DECIMAL(18,2)) AS r,
    CAST(c * 100 AS HUGEINT) * CAST((pa + ar + child) * 100 AS HUGEINT) - CAST(a * 100 AS HUGEINT) * CAST(b * 100 AS HUGEINT) AS n,
    CAST(b * 100 AS HUGEINT) AS d
  FROM measures),
reserve AS (
  SELECT *,
    CASE WHEN task_id IS NOT NULL AND NOT bad AND d <> 0 THEN
      CAST(CAST((CASE WHEN sign(n) * sign(d) < 0 THEN -1 ELSE 1 END)
                * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
    END AS reserve
  FROM cents),
judged AS (
  SELECT *,
    CASE WHEN task_id IS NULL THEN 'NO_TASK' WHEN c = 0 THEN 'NO_COST_BUDGET' WHEN b = 0 THEN 'NO_REVENUE_BUDGET'
         WHEN bad THEN 'BAD_HISTORY' WHEN reserve = 0 THEN 'ZERO_RESERVE' ELSE 'POST' END AS outcome
  FROM reserve)
SELECT project_id,
  CASE WHEN project_id > (SELECT min(project_id) FROM judged
                          WHERE outcome IN ('NO_TASK', 'NO_COST_BUDGET', 'NO_REVENUE_BUDGET', 'BAD_HISTORY'))
       THEN 'HALTED' ELSE outcome END AS outcome
FROM judged
