-- Development of warranty cost by creation quarter and age, continued to the oldest cohort's age.
with task as (
    select project_id, date_trunc('quarter', creation_date)::date as cohort,
        list_filter(tasks, lambda t: t.task_number = '14001-WCP') as own
    from projects
), member as (
    select project_id, cohort, own[1].task_id as task_id from task where len(own) = 1 and cohort < date '2025-01-01'
), budget as (
    select m.cohort, count(*) as n_projects, sum(coalesce((
        select sum(coalesce(l.raw_cost, 0)) from budget_versions v, unnest(v.lines) as x(l)
        where v.project_id = m.project_id and l.task_id = m.task_id and v.budget_type_code = 'AC' and v.budget_status_code = 'B'
            and v.version_number = (select max(w.version_number) from budget_versions w
                where w.project_id = v.project_id and w.budget_type_code = 'AC' and w.budget_status_code = 'B')), 0)) as budget
    from member m group by m.cohort
), item as (
    select distinct on (i.expenditure_item_id) m.cohort,
        greatest(0, datediff('quarter', m.cohort, i.expenditure_item_date::date)) as age,
        list_sum(list_transform(list_filter(i.cost_lines, lambda l: l.transfer_status_code in ('V', 'A')), lambda l: coalesce(l.amount, 0))) as cost
    from expenditure_items i join member m using (project_id, task_id)
    where i.transaction_source not in ('Warranty Provision', 'Warranty Cost') and i.expenditure_item_date < timestamp '2025-01-01'
), reach as (
    select *, datediff('quarter', cohort, date '2024-10-01') as n from budget
), triangle as (
    select r.cohort, r.n, a.age, coalesce((select sum(cost) from item i where i.cohort = r.cohort and i.age <= a.age), 0) as total
    from reach r, range(0, 200) as a(age) where a.age <= r.n
), growth as (
    select x.age, case when sum(x.total) = 0 then 1.0::double else sum(y.total)::double / sum(x.total)::double end as factor
    from triangle x join triangle y on y.cohort = x.cohort and y.age = x.age + 1 group by x.age
)
select r.cohort, r.n_projects, t.total::decimal(18, 2) as cost_to_date,
    list_reduce(list_prepend(t.total::double, coalesce((select list(factor order by age) from growth g where g.age >= r.n), [])),
        lambda cost, factor: cost * factor) as expected_cost,
    r.budget::decimal(18, 2) as budget
from reach r join triangle t on t.cohort = r.cohort and t.age = r.n
