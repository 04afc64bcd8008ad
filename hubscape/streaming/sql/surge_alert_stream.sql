-- Hours from April on that lie above the fence of the months before.
with history as (
    select province, district, quantile_cont(demand, 0.25) as q1, quantile_cont(demand, 0.75) as q3
    from orders_hourly
    where order_date < date '2021-04-01'
    group by all
)
select province, district, order_date, order_hour, demand, q3 + 1.5 * (q3 - q1) as fence, demand - fence as excess
from orders_hourly
join history using (province, district)
where order_date >= date '2021-04-01' and demand > fence
