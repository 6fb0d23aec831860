SELECT transaction_source, batch_name,
  count(*) FILTER (WHERE status = 'ERROR') AS n_error,
  count(*) FILTER (WHERE outbound_status_code = 'R') AS n_rejected
FROM interface_rows GROUP BY ALL
