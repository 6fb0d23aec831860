-- Net of each account's entries in its ledgers' latest open periods; NULL without such entries.
WITH periods AS (
  SELECT DISTINCT p.ledger_id, p.period_name FROM gl_periods p
  WHERE p.closing_status = 'O' AND p.adjustment_period_flag = 'N'
    AND p.start_date = (SELECT max(q.start_date) FROM gl_periods q WHERE q.ledger_id = p.ledger_id
                          AND q.closing_status = 'O' AND q.adjustment_period_flag = 'N'))
SELECT a.code_combination_id,
  (SELECT CAST(sum(coalesce(b.begin_balance_dr, 0) - coalesce(b.begin_balance_cr, 0)
                   + coalesce(b.period_net_dr, 0) - coalesce(b.period_net_cr, 0)) AS DECIMAL(18,2))
   FROM unnest(a.balances) AS u(b)
   WHERE EXISTS (SELECT 1 FROM periods p WHERE p.ledger_id = b.ledger_id AND p.period_name = b.period_name)) AS balance
FROM gl_accounts a
