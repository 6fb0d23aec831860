SELECT orig_transaction_reference,
  CAST(CASE WHEN attribute10 IS NULL THEN 0
            WHEN regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN round(CAST(trim(attribute10) AS DECIMAL(38,12)), 2) END AS DECIMAL(18,2)) AS amount,
  attribute10 IS NOT NULL
    AND NOT regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS malformed
FROM interface_rows
