-- Mean demand per district and hour of day.
select province, district, order_hour, count(*) as days, sum(demand)::bigint as total_demand,
    total_demand / days as mean_demand
from demand_mart
group by province, district, order_hour
