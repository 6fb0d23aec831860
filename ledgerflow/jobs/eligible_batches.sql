SELECT transaction_source, batch_name, count(*) AS n_rows
FROM interface_rows WHERE status = 'ELIGIBLE' GROUP BY ALL
