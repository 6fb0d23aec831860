-- Created cost postings per project and period: first-type legs, second-type legs and their net.
SELECT project_id, attribute8 AS period,
  CAST(coalesce(sum(CASE WHEN expenditure_type = 'Warranty Charge' THEN coalesce(raw_cost, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS charged,
  CAST(coalesce(sum(CASE WHEN expenditure_type = 'Warranty Offset' THEN coalesce(raw_cost, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS "offset",
  CAST(coalesce(sum(coalesce(raw_cost, 0)), 0) AS DECIMAL(18,2)) AS net,
  count(*) AS n_rows
FROM interface_rows
WHERE status = 'CREATED' AND transaction_source = 'Warranty Cost'
  AND expenditure_type IN ('Warranty Charge', 'Warranty Offset')
GROUP BY project_id, attribute8
