-- Cost not yet reclassified: other sources' V/A lines plus own-source lines not of the first type.
SELECT project_id,
  CAST(sum((SELECT coalesce(sum(CASE
      WHEN transaction_source IS NOT NULL AND transaction_source <> 'Warranty Cost'
           AND l.transfer_status_code IN ('V', 'A') THEN coalesce(l.amount, 0)
      WHEN transaction_source = 'Warranty Cost' AND expenditure_type <> 'Warranty Charge' THEN coalesce(l.amount, 0)
      ELSE 0 END), 0) FROM unnest(cost_lines) AS u(l))) AS DECIMAL(18,2)) AS total
FROM (SELECT * FROM expenditure_items QUALIFY row_number() OVER (PARTITION BY expenditure_item_id) = 1)
GROUP BY project_id
