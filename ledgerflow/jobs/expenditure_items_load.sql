-- Items once per id with their cost-line count and the first issue that makes their costs unusable.
SELECT expenditure_item_id, project_id, CAST(coalesce(len(cost_lines), 0) AS INTEGER) AS n_cost_lines,
  CASE WHEN coalesce(len(cost_lines), 0) = 0 THEN 'NO_COST_LINE'
       WHEN raw_cost IS NULL THEN 'NULL_RAW_COST'
       WHEN transaction_source IS NULL THEN 'NULL_SOURCE'
       WHEN creation_date > expenditure_item_date + INTERVAL 90 DAY THEN 'LATE' END AS issue
FROM expenditure_items
QUALIFY row_number() OVER (PARTITION BY expenditure_item_id) = 1
