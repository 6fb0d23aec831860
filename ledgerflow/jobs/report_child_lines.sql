-- Cost lines of child projects whose selected parent has an item in 2023-01-01 to 2025-03-06.
WITH unit AS (
  SELECT code_id AS org_id, min(code) AS unit_short_name
  FROM ref_codes WHERE kind = 'OPERATING_UNIT' GROUP BY code_id),
supplier AS (
  SELECT code_id, CASE WHEN count(*) = 1 THEN max(name) END AS name
  FROM ref_codes WHERE kind = 'SUPPLIER' GROUP BY code_id),
items AS (
  SELECT * FROM expenditure_items
  WHERE CAST(expenditure_item_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-03-06'
  QUALIFY row_number() OVER (PARTITION BY expenditure_item_id) = 1),
parents AS (
  SELECT p.project_number FROM projects p JOIN unit u ON u.org_id = p.org_id
  WHERE p.project_number IS NOT NULL AND p.project_type IS NOT NULL AND u.unit_short_name IS NOT NULL
    AND EXISTS (SELECT 1 FROM items i WHERE i.project_id = p.project_id)),
children AS (
  SELECT c.project_id FROM projects c JOIN unit u ON u.org_id = c.org_id
  WHERE u.unit_short_name IS NOT NULL AND c.parent_project_number IN (SELECT project_number FROM parents))
SELECT i.expenditure_item_id, x.l.line_num, i.project_id, x.l.amount, x.l.burdened_cost, s.name AS vendor_name
FROM items i CROSS JOIN unnest(i.cost_lines) AS x(l)
LEFT JOIN supplier s ON s.code_id = i.vendor_id
WHERE i.project_id IN (SELECT project_id FROM children)
