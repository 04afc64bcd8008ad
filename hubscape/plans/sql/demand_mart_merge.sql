-- The mart with the history of the monthly loads that built each row.
with per_load as (
    select province, district, parsed_date as order_date, order_hour, strftime(received_at, '%Y-%m') as load_month,
        coalesce(sum(order_count), 0)::bigint as added
    from judged_orders
    where outcome = 'valid'
    group by province, district, parsed_date, order_hour, load_month
), history as (
    select province, district, order_date, order_hour, count(*)::int as loads,
        arg_min(added, load_month) as first_demand, max(load_month) as last_load
    from per_load
    group by all
)
select m.*, loads, first_demand, last_load
from demand_mart m
join history using (province, district, order_date, order_hour)
