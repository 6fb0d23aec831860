-- Position of each ELIGIBLE row in export order, NULLs first.
SELECT orig_transaction_reference,
  CAST(row_number() OVER (ORDER BY transaction_source NULLS FIRST, batch_name NULLS FIRST, project_id NULLS FIRST,
                                   task_id NULLS FIRST, orig_transaction_reference NULLS FIRST) AS BIGINT) AS position
FROM interface_rows WHERE status = 'ELIGIBLE'
