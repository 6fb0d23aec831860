-- Open, non-adjustment periods with the latest start date of their ledger.
SELECT DISTINCT p.ledger_id, p.period_name, p.start_date
FROM gl_periods p
WHERE p.closing_status = 'O' AND p.adjustment_period_flag = 'N'
  AND p.start_date = (
    SELECT max(q.start_date) FROM gl_periods q
    WHERE q.ledger_id = p.ledger_id AND q.closing_status = 'O' AND q.adjustment_period_flag = 'N')
