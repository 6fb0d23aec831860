-- Enabled accounts, their balance, their last use and what can be done with them.
with open_period as (
    select distinct ledger_id, period_name from gl_periods p where closing_status = 'O' and adjustment_period_flag = 'N'
        and start_date = (select max(q.start_date) from gl_periods q where q.ledger_id = p.ledger_id and q.closing_status = 'O' and q.adjustment_period_flag = 'N')
), balance as (
    select code_combination_id, sum(coalesce(b.begin_balance_dr, 0) - coalesce(b.begin_balance_cr, 0)
        + coalesce(b.period_net_dr, 0) - coalesce(b.period_net_cr, 0))::decimal(18, 2) as balance
    from gl_accounts, unnest(balances) as x(b) where (b.ledger_id, b.period_name) in (select (ledger_id, period_name) from open_period) group by all
), used as (
    select account, max(day) as last_used from (
        select expenditure_item_date::date as day, unnest([l.dr_code_combination_id, l.cr_code_combination_id]) as account
        from expenditure_items, unnest(cost_lines) as x(l)) group by account
)
select a.code_combination_id, b.balance, u.last_used,
    case when b.balance <> 0 then 'HAS_BALANCE' when u.last_used >= date '2025-03-06' - 90 then 'IN_USE'
        when (select count(*) from gl_accounts o where o.concatenated_segments = a.concatenated_segments) > 1 then 'SHARED_CODE' else 'DISABLE' end as verdict
from gl_accounts a left join balance b using (code_combination_id) left join used u on u.account = a.code_combination_id
where a.enabled_flag = 'Y'
