-- Raw order reports with their parsed date and their first fault.
with dated as (
    select *,
        case when regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') and order_date not like '0000%'
            then try_cast(order_date as date) end as parsed_date
    from delivery_orders
)
select *,
    case
        when parsed_date is null then 'bad_date'
        when order_hour is null or order_hour < 0 or order_hour > 23 then 'bad_hour'
        when province is null or district is null then 'no_place'
        when order_count < 0 then 'negative_count'
        else 'valid'
    end as outcome
from dated
