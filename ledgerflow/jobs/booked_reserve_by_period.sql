SELECT project_id, attribute8 AS period,
  CAST(round(sum(CASE WHEN attribute10 IS NULL THEN 0
                      WHEN regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN CAST(trim(attribute10) AS DECIMAL(28,10)) ELSE 0 END), 2) AS DECIMAL(18,2)) AS booked,
  count(*) FILTER (WHERE attribute10 IS NOT NULL
                   AND NOT regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad_rows
FROM interface_rows WHERE status = 'CREATED' AND transaction_source = 'Warranty Provision'
GROUP BY ALL
