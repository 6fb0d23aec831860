SELECT transaction_source, batch_name,
  count(*) FILTER (WHERE status = 'CREATED') AS n_created,
  count(*) FILTER (WHERE status = 'ERROR') AS n_error,
  count(*) FILTER (WHERE status = 'ELIGIBLE') AS n_eligible,
  count(*) FILTER (WHERE status = 'READY') AS n_ready,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('CREATED', 'ERROR', 'ELIGIBLE', 'READY')) AS n_other,
  count(*) FILTER (WHERE outbound_status_code = 'R') AS n_rejected,
  CAST(sum(raw_cost) AS DECIMAL(18,2)) AS amount
FROM interface_rows GROUP BY ALL
