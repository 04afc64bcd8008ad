-- One verdict row per district.
with surges as (
    select province, district, count(*) as surges from demand_surge_hours group by all
), peaks as (
    select province, district, list(order_hour order by peak_rank) as peak_hours from peak_hours_top3 group by all
)
select f.*, coalesce(surges, 0) as surge_hours, 100 * surge_hours / f.hours as surge_pct, peak_hours,
    w.weekday as busiest_weekday, lift_pct as rain_lift_pct
from demand_fences f
left join surges using (province, district)
join peaks using (province, district)
join rain_demand_lift using (province, district)
join weekday_demand_profile w using (province, district)
where w.demand_rank = 1
