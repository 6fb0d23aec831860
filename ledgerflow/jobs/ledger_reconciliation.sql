-- Project charges and ledger movements by account and period.
with line as (
    select unnest(cost_lines, recursive := true) from (select distinct on (expenditure_item_id) cost_lines from expenditure_items)
), charged as (
    select account, gl_period_name as period, sum(amount) as amount from (
        select dr_code_combination_id as account, gl_period_name, coalesce(amount, 0) as amount from line where transfer_status_code in ('V', 'A')
        union all
        select cr_code_combination_id, gl_period_name, -coalesce(amount, 0) from line where transfer_status_code in ('V', 'A'))
    where account is not null and gl_period_name is not null group by all
), moved as (
    select code_combination_id as account, b.period_name as period, sum(coalesce(b.period_net_dr, 0) - coalesce(b.period_net_cr, 0)) as amount
    from gl_accounts, unnest(balances) as x(b) group by all
)
select account as code_combination_id, period as period_name, coalesce(c.amount, 0)::decimal(18, 2) as project_amount,
    coalesce(m.amount, 0)::decimal(18, 2) as ledger_amount, (coalesce(m.amount, 0) - coalesce(c.amount, 0))::decimal(18, 2) as difference,
    case when m.amount is null then 'NOT_IN_LEDGER' when c.amount is null then 'NOT_IN_PROJECTS' when m.amount = c.amount then 'MATCHED' else 'DIFFERS' end as result
from charged c full join moved m using (account, period)
