SELECT org_id, project_id, task_id, expenditure_type, transaction_source,
       max(orig_transaction_reference) AS orig_transaction_reference
FROM interface_rows WHERE status = 'ERROR' GROUP BY ALL
