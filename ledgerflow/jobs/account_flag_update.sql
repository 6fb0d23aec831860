-- The next accounts snapshot: each account's last applied request sets its flag, update time and user.
WITH periods AS (
  SELECT DISTINCT p.ledger_id, p.period_name FROM gl_periods p
  WHERE p.closing_status = 'O' AND p.adjustment_period_flag = 'N'
    AND p.start_date = (SELECT max(q.start_date) FROM gl_periods q WHERE q.ledger_id = p.ledger_id
                          AND q.closing_status = 'O' AND q.adjustment_period_flag = 'N')),
req AS (
  SELECT r.request_id, r.argument2 AS flag,
    (SELECT count(*) FROM gl_accounts a WHERE a.concatenated_segments = r.argument1) AS n,
    (SELECT CASE WHEN count(*) = 1 THEN max(a.code_combination_id) END FROM gl_accounts a
     WHERE a.concatenated_segments = r.argument1) AS ccid,
    (SELECT CASE WHEN count(*) = 1 THEN max(a.enabled_flag) END FROM gl_accounts a
     WHERE a.concatenated_segments = r.argument1) AS stored
  FROM run_requests r WHERE r.program = 'ACCOUNT_STATUS'),
bal AS (
  SELECT a.code_combination_id,
    (SELECT CAST(sum(coalesce(b.begin_balance_dr, 0) - coalesce(b.begin_balance_cr, 0)
                     + coalesce(b.period_net_dr, 0) - coalesce(b.period_net_cr, 0)) AS DECIMAL(18,2))
     FROM unnest(a.balances) AS u(b)
     WHERE EXISTS (SELECT 1 FROM periods p WHERE p.ledger_id = b.ledger_id AND p.period_name = b.period_name)) AS balance
  FROM gl_accounts a),
eff AS (
  SELECT q.*, b.balance,
    CASE WHEN q.flag = 'Y' THEN 'Y'
         WHEN q.flag = 'N' AND NOT coalesce(b.balance <> 0, false) THEN 'N' END AS effect
  FROM req q LEFT JOIN bal b ON b.code_combination_id = q.ccid),
judged AS (
  SELECT e.*,
    coalesce((SELECT e2.effect FROM eff e2
              WHERE e2.ccid = e.ccid AND e2.request_id < e.request_id AND e2.effect IS NOT NULL
              ORDER BY e2.request_id DESC LIMIT 1), e.stored) AS state
  FROM eff e),
outcome AS (
  SELECT *,
    CASE WHEN n = 0 THEN 'NOT_FOUND' WHEN n > 1 THEN 'AMBIGUOUS'
         WHEN flag IS NULL OR flag NOT IN ('Y', 'N') THEN 'INVALID_FLAG'
         WHEN flag = 'Y' AND state = 'Y' THEN 'ALREADY_ENABLED'
         WHEN flag = 'Y' THEN 'APPLIED'
         WHEN state = 'N' THEN 'ALREADY_DISABLED'
         WHEN balance IS NOT NULL AND balance <> 0 THEN 'BALANCE_EXISTS'
         ELSE 'APPLIED' END AS outcome
  FROM judged),
applied AS (
  SELECT ccid, arg_max(flag, request_id) AS flag FROM outcome WHERE outcome = 'APPLIED' GROUP BY ccid)
SELECT a.code_combination_id, coalesce(p.flag, a.enabled_flag) AS enabled_flag,
  CASE WHEN p.flag IS NOT NULL THEN TIMESTAMP '2025-03-06 14:35:09' ELSE a.last_update_date END AS last_update_date,
  CASE WHEN p.flag IS NOT NULL THEN CAST(0 AS BIGINT) ELSE a.last_updated_by END AS last_updated_by
FROM gl_accounts a LEFT JOIN applied p ON p.ccid = a.code_combination_id
