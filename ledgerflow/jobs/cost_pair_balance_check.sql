SELECT project_id, batch_name, count(*) AS n_rows, CAST(sum(raw_cost) AS DECIMAL(18,2)) AS net,
       sum(raw_cost) = 0 AS balanced
FROM interface_rows WHERE transaction_source = 'Warranty Cost' GROUP BY ALL
