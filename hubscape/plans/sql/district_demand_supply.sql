-- Orders, stores, households and footfall growth per district name.
with ordered as (
    select district, sum(demand)::bigint as demand from orders_hourly group by district
), listed as (
    select district, count(*) as stores from address_cleaning where source = 'store' group by district
), housed as (
    select district, sum(households)::bigint as households from counted_complexes group by district
)
select district, demand, stores, households, growth_pct as footfall_growth_pct,
    demand / stores as orders_per_store, demand / nullif(households, 0) as orders_per_household
from ordered
full join listed using (district)
full join housed using (district)
full join footfall_trend using (district)
