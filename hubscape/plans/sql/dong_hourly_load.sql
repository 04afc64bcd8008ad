-- District demand shared among its neighbourhoods by households.
with shares as (
    select district, dong, sum(g.households)::bigint as households,
        sum(g.households) / nullif(sum(sum(g.households)) over (partition by district), 0) as share
    from apartment_geocode g
    group by district, dong
), means as (
    select district, order_hour, avg(demand) as district_mean from demand_mart group by all
)
select district, dong, order_hour, households, share, district_mean, share * district_mean as expected_orders
from shares
join means using (district)
