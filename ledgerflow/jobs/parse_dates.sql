-- The first day of each posting's period, read from its label.
select orig_transaction_reference, '01-' || attribute8 as date_text,
    case when regexp_full_match(upper(trim('01-' || attribute8)), '[0-9]{1,2}-[A-Z]{3}-([0-9]{2}|[0-9]{4})') then coalesce(
        try_strptime(regexp_replace(upper(trim('01-' || attribute8)), '-([0-9]{2})$', '-20\1'), '%d-%b-%Y')) end::date as parsed
from interface_rows
