-- Ids on items that name no record or several.
with item as (select distinct on (expenditure_item_id) * from expenditure_items),
reference as (
    select 'JOB' as kind, job_id as id, null::bigint as org_id, raw_cost from item
    union all select 'SUPPLIER', vendor_id, null, raw_cost from item
    union all select 'PO_LINE', po_line_id, null, raw_cost from item
    union all select 'WIP_RESOURCE', wip_resource_id, null, raw_cost from item
    union all select 'INVENTORY_ITEM', inventory_item_id, org_id, raw_cost from item
    union all select 'PERSON', incurred_by_person_id, null, raw_cost from item
    union all select 'TASK', task_id, null, raw_cost from item
), used as (
    select kind, id, org_id, count(*) as n_items, sum(coalesce(raw_cost, 0))::decimal(18, 2) as cost from reference where id is not null group by all
), counted as (
    select *, case kind when 'PERSON' then (select count(*) from people p where p.person_id = u.id)
        when 'TASK' then (select count(*) from projects, unnest(tasks) as x(t) where t.task_id = u.id)
        else (select count(*) from ref_codes r where r.kind = u.kind and r.code_id = u.id and (u.kind <> 'INVENTORY_ITEM' or r.org_id = u.org_id)) end as n_records
    from used u
)
select kind, id, org_id, n_records, n_items, cost from counted where n_records <> 1
