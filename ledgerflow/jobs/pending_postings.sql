SELECT project_id, transaction_source,
  count(*) FILTER (WHERE status = 'ELIGIBLE') AS n_eligible,
  count(*) FILTER (WHERE status = 'READY') AS n_ready,
  CAST(coalesce(sum(raw_cost), 0) AS DECIMAL(18,2)) AS amount
FROM interface_rows WHERE status IN ('ELIGIBLE', 'READY') GROUP BY ALL
