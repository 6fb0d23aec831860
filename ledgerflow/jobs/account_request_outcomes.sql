WITH periods AS (
  SELECT DISTINCT p.ledger_id, p.period_name FROM gl_periods p
  WHERE p.closing_status = 'O' AND p.adjustment_period_flag = 'N'
    AND p.start_date = (SELECT max(q.start_date) FROM gl_periods q WHERE q.ledger_id = p.ledger_id
                          AND q.closing_status = 'O' AND q.adjustment_period_flag = 'N')),
req AS (
  SELECT r.request_id, r.argument2 AS flag,
    (SELECT count(*) FROM gl_accounts a WHERE a.concatenated_segments = r.argument1) AS n,
    (SELECT max(a.enabled_flag) FROM gl_accounts a WHERE a.concatenated_segments = r.argument1) AS stored,
    (SELECT sum(coalesce(b.begin_balance_dr, 0) - coalesce(b.begin_balance_cr, 0)
                + coalesce(b.period_net_dr, 0) - coalesce(b.period_net_cr, 0))
     FROM gl_accounts a, unnest(a.balances) AS u(b)
     WHERE a.concatenated_segments = r.argument1
       AND EXISTS (SELECT 1 FROM periods p WHERE p.ledger_id = b.ledger_id AND p.period_name = b.period_name)) AS balance
  FROM run_requests r WHERE r.program = 'ACCOUNT_STATUS')
SELECT request_id,
  CASE WHEN n = 0 THEN 'NOT_FOUND' WHEN n > 1 THEN 'AMBIGUOUS'
       WHEN flag IS NULL OR flag NOT IN ('Y', 'N') THEN 'INVALID_FLAG'
       WHEN flag = 'Y' AND stored = 'Y' THEN 'ALREADY_ENABLED'
       WHEN flag = 'Y' THEN 'APPLIED'
       WHEN stored = 'N' THEN 'ALREADY_DISABLED'
       WHEN balance IS NOT NULL AND balance <> 0 THEN 'BALANCE_EXISTS'
       ELSE 'APPLIED' END AS outcome
FROM req
