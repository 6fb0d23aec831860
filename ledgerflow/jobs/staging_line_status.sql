-- ELIGIBLE rows after the copy: READY when the line key is complete, else ERROR.
SELECT orig_transaction_reference,
  CASE WHEN org_id IS NULL OR project_id IS NULL OR task_id IS NULL OR expenditure_type IS NULL
         OR transaction_source IS NULL OR batch_name IS NULL OR orig_transaction_reference IS NULL
       THEN 'ERROR' ELSE 'READY' END AS status,
  CASE WHEN org_id IS NULL OR project_id IS NULL OR task_id IS NULL OR expenditure_type IS NULL
         OR transaction_source IS NULL OR batch_name IS NULL OR orig_transaction_reference IS NULL
       THEN 'Incomplete line key' ELSE status_message END AS status_message
FROM interface_rows WHERE status = 'ELIGIBLE'
