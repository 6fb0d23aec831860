-- Sums over each project and all projects below it, by walking down the parent numbers.
with recursive program(top, project_id) as (
    select project_id, project_id from projects
    union
    select g.top, c.project_id from program g join projects p on p.project_id = g.project_id
        join projects c on c.parent_project_number = p.project_number
), cost as (
    select project_id, sum(list_sum(list_transform(cost_lines, lambda l: case
        when transaction_source <> 'Warranty Cost' and l.transfer_status_code in ('V', 'A') then coalesce(l.amount, 0)
        when transaction_source = 'Warranty Cost' and expenditure_type <> 'Warranty Charge' then coalesce(l.amount, 0) else 0 end))) as cost
    from (select distinct on (expenditure_item_id) * from expenditure_items) group by project_id
), draft as (
    select distinct on (project_id, draft_revenue_num) project_id, items, case when generation_error_flag = 'Y' then 'GENERATION ERROR'
        when released_date is null then 'UNRELEASED' else coalesce(map {'P': 'RELEASED', 'X': 'REJECTED IN TRANSFER',
            'T': 'TRANSFERRED', 'A': 'ACCEPTED', 'R': 'REJECTED'}[transfer_status_code], 'RECEIVED') end as status
    from draft_revenues
), revenue as (
    select project_id, sum(list_sum(list_transform(items, lambda i: coalesce(i.amount, 0)))) as revenue from draft
    where status in (select lookup_code from lookups where lookup_type = 'INVOICE/REVENUE STATUS' and meaning in ('Released', 'Accepted'))
    group by project_id
)
select g.top as project_id, count(*) as n_projects,
    coalesce(sum(case when g.project_id = g.top then c.cost end), 0)::decimal(18, 2) as own_cost,
    coalesce(sum(c.cost), 0)::decimal(18, 2) as program_cost, coalesce(sum(r.revenue), 0)::decimal(18, 2) as program_revenue
from program g left join cost c on c.project_id = g.project_id left join revenue r on r.project_id = g.project_id
group by g.top
