-- Demand per kind of day and part of the day.
select province, district,
    case when order_date in (select holiday from holidays) then 'holiday'
        when isodow(order_date) > 5 then 'weekend' else 'workday' end as day_type,
    case when order_hour in (11, 12, 13) then 'lunch' when order_hour in (17, 18, 19, 20) then 'dinner'
        when order_hour >= 21 or order_hour <= 3 then 'late_night' else 'other' end as daypart,
    count(*) as hours, avg(demand) as mean_demand, max(demand) as max_demand
from demand_mart
group by province, district, day_type, daypart
