-- Hours and orders that each join drops.
select province, district, count(*) as order_hours, sum(o.demand)::bigint as demand,
    count(*) - count(m.demand) as no_weather_hours,
    (sum(o.demand) - coalesce(sum(m.demand), 0))::bigint as no_weather_demand,
    count(m.demand) - count(v.demand) as no_visibility_hours,
    (coalesce(sum(m.demand), 0) - coalesce(sum(v.demand), 0))::bigint as no_visibility_demand,
    count(v.demand) as kept_hours
from orders_hourly o
left join demand_mart m using (province, district, order_date, order_hour)
left join demand_mart_visibility v using (province, district, order_date, order_hour)
group by province, district
