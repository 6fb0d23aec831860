-- Rows of batches with an ELIGIBLE row, after one ERROR row fails its whole batch.
SELECT r.orig_transaction_reference,
  CASE WHEN f.failed THEN 'ERROR' ELSE r.status END AS status,
  CASE WHEN f.failed THEN coalesce(r.status_message, 'Batch sibling failed') ELSE r.status_message END AS status_message
FROM interface_rows r
JOIN (SELECT transaction_source, batch_name, bool_or(status = 'ERROR') AS failed FROM interface_rows
      GROUP BY transaction_source, batch_name HAVING bool_or(status = 'ELIGIBLE')) f
  ON f.transaction_source IS NOT DISTINCT FROM r.transaction_source AND f.batch_name IS NOT DISTINCT FROM r.batch_name
WHERE r.status IN ('ELIGIBLE', 'ERROR')
