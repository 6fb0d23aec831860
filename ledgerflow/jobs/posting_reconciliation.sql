-- Interface rows that are created or posted, then posted items that no interface row explains.
WITH posted AS (
  SELECT DISTINCT expenditure_item_id, project_id, transaction_source, attribute9, orig_transaction_reference, raw_cost, attribute1
  FROM expenditure_items WHERE transaction_source IN ('Warranty Provision', 'Warranty Cost')),
staged AS (
  SELECT r.*, list(p.expenditure_item_id) FILTER (p.expenditure_item_id IS NOT NULL) AS ids, sum(p.raw_cost) AS posted_amount
  FROM (SELECT orig_transaction_reference AS ref, transaction_source, batch_name, status, raw_cost FROM interface_rows) r
  LEFT JOIN posted p ON p.transaction_source = r.transaction_source AND p.attribute9 = r.batch_name
    AND p.orig_transaction_reference = CAST(r.ref AS VARCHAR)
  GROUP BY ALL)
SELECT transaction_source, ref AS orig_transaction_reference, list_max(ids) AS expenditure_item_id,
       coalesce(len(ids), 0) AS n_items, raw_cost AS staged_amount, posted_amount,
       CASE WHEN ids IS NULL THEN 'NOT_POSTED' WHEN len(ids) > 1 THEN 'POSTED_TWICE'
            WHEN status IS DISTINCT FROM 'CREATED' THEN 'NOT_CONFIRMED'
            WHEN raw_cost = posted_amount THEN 'MATCHED' ELSE 'AMOUNT_DIFFERS' END AS result
FROM staged WHERE status = 'CREATED' OR ids IS NOT NULL
UNION ALL
SELECT transaction_source, NULL, expenditure_item_id, 1, NULL, raw_cost,
       CASE WHEN coalesce(attribute1, 'X') <> (SELECT q.project_number FROM projects q WHERE q.project_id = p.project_id)
            THEN 'MANUAL' ELSE 'UNKNOWN' END
FROM posted p
WHERE NOT EXISTS (SELECT 1 FROM interface_rows r WHERE r.transaction_source = p.transaction_source
                  AND r.batch_name = p.attribute9 AND CAST(r.orig_transaction_reference AS VARCHAR) = p.orig_transaction_reference)
