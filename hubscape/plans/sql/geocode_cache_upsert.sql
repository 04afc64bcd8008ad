-- The final cache, compared with the one built before November.
with early as (
    select *
    from geocode_reply_parse
    where status = 'ok' and fetched_at < timestamp '2025-11-01'
    qualify row_number() over (partition by query_text order by fetched_at desc, request_id desc) = 1
)
select p.*,
    case
        when early.request_id is null then 'inserted'
        when (early.lat, early.lon) != (p.lat, p.lon) then 'moved'
        when early.request_id != p.request_id then 'confirmed'
        else 'kept'
    end as action
from address_points p
left join early using (query_text)
