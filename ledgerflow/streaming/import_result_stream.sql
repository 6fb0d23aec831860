-- Exported batches and how far their import is at 2025-03-06 14:35:09.
with batches as (
    select transaction_source, batch_name, count(*) as n_ready, max(creation_date) as staged_at
    from interface_rows where status = 'READY' group by all
), found as (
    select b.*, r.request_id, r.concurrent_request_id, upper(r.phase) as phase, upper(r.status) as status,
           case when r.request_id is null then b.staged_at else r.requested_at end as waiting_since
    from batches b left join run_requests r on r.request_id = (
        select max(x.request_id) from run_requests x
        where x.program = 'TXN_IMPORT' and x.argument1 = b.transaction_source and x.argument2 = b.batch_name)
)
select transaction_source, batch_name, n_ready, request_id, waiting_since,
       case when request_id is not null and coalesce(concurrent_request_id, 0) < 1 then 'FAILED'
            when phase is distinct from 'COMPLETE' then
                case when timestamp '2025-03-06 14:35:09' > waiting_since + interval 900 second then 'OVERDUE' else 'WAITING' end
            when status is distinct from 'NORMAL' then 'FAILED'
            when exists (select 1 from interface_rows i where i.transaction_source = found.transaction_source
                         and i.batch_name = found.batch_name and i.outbound_status_code = 'R') then 'REJECTED'
            else 'IMPORTED' end as state
from found
