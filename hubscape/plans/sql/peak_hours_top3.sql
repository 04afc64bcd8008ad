-- Each district's three busiest hours of the day.
select province, district,
    row_number() over (partition by province, district order by mean_demand desc, order_hour)::int as peak_rank,
    order_hour, mean_demand
from hourly_demand_profile
qualify peak_rank <= 3
