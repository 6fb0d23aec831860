-- The name that each item's person had on the item's day.
select i.expenditure_item_id, (
    select arg_max(p.full_name, p.effective_start_date) from people p
    where p.person_id = i.incurred_by_person_id and cast(p.effective_start_date as date) <= cast(i.expenditure_item_date as date)
) as person_name
from (select distinct expenditure_item_id, incurred_by_person_id, expenditure_item_date from expenditure_items) i
