-- Each interface row with the first reason it cannot feed the posting jobs (blank text counts as NULL).
SELECT orig_transaction_reference, reason IS NULL AS valid, reason
FROM (
  SELECT orig_transaction_reference,
    CASE WHEN org_id IS NULL OR project_id IS NULL OR task_id IS NULL OR orig_transaction_reference IS NULL
              OR nullif(trim(expenditure_type), '') IS NULL OR nullif(trim(transaction_source), '') IS NULL
              OR nullif(trim(batch_name), '') IS NULL THEN 'NULL_KEY'
         WHEN status IS NULL OR status NOT IN ('CREATED', 'ERROR', 'ELIGIBLE', 'READY') THEN 'BAD_STATUS'
         WHEN nullif(trim(attribute10), '') IS NULL
              OR NOT regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'BAD_AMOUNT'
    END AS reason
  FROM interface_rows)
