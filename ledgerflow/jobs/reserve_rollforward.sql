-- Movements of the reserve per project and month; a balance is the sum of all months up to it.
WITH movements AS (
  SELECT project_id, date_trunc('month', expenditure_item_date) AS month,
         CASE WHEN regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(attribute10) AS DECIMAL(28,10)) ELSE 0 END AS accrued,
         0 AS adjusted, 0 AS used,
         CASE WHEN regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 0 ELSE 1 END AS unreadable
  FROM interface_rows WHERE transaction_source = 'Warranty Provision' AND status = 'CREATED'
  UNION ALL
  SELECT project_id, date_trunc('month', expenditure_item_date), 0, 0, coalesce(raw_cost, 0), 0
  FROM interface_rows WHERE transaction_source = 'Warranty Cost' AND expenditure_type = 'Warranty Charge' AND status = 'CREATED'
  UNION ALL
  SELECT project_id, date_trunc('month', expenditure_item_date), 0, coalesce(raw_cost, 0), 0, 0
  FROM (SELECT DISTINCT ON (i.expenditure_item_id) i.*, p.project_number
        FROM expenditure_items i JOIN projects p USING (project_id) WHERE i.transaction_source = 'Warranty Provision')
  WHERE coalesce(attribute1, 'X') <> project_number),
months AS (
  SELECT project_id, CAST(month AS DATE) AS month, round(sum(accrued), 2) AS accrued, round(sum(adjusted), 2) AS adjusted,
         round(sum(used), 2) AS used, sum(unreadable) AS unreadable
  FROM movements GROUP BY ALL)
SELECT m.project_id, m.month,
  coalesce((SELECT sum(b.accrued + b.adjusted - b.used) FROM months b WHERE b.project_id = m.project_id AND b.month < m.month), 0) AS opening,
  m.accrued, m.adjusted, m.used,
  (SELECT sum(b.accrued + b.adjusted - b.used) FROM months b WHERE b.project_id = m.project_id AND b.month <= m.month) AS closing,
  m.unreadable
FROM months m
