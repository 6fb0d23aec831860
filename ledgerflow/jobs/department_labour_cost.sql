-- Labour by month and the department that was valid on each day worked.
with item as (
    select distinct on (expenditure_item_id) * from expenditure_items where system_linkage_function in ('ST', 'OT')
), placed as (
    select i.*, (select arg_max_null(p.department_id, p.effective_start_date) from people p
        where p.person_id = i.incurred_by_person_id and p.effective_start_date::date <= i.expenditure_item_date::date) as department_id
    from item i
)
select department_id, date_trunc('month', expenditure_item_date)::date as month, count(distinct incurred_by_person_id) as n_people,
    sum(coalesce(quantity, 0))::decimal(18, 4) as hours,
    sum(case when system_linkage_function = 'OT' then coalesce(quantity, 0) else 0 end)::decimal(18, 4) as overtime_hours,
    sum(coalesce(raw_cost, 0))::decimal(18, 2) as cost
from placed group by all
