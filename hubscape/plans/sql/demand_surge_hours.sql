-- Hours above their district's fence.
select province, district, order_date, order_hour, demand, rain_mm, snow_cm, fence,
    100 * count(*) over (partition by province, district) / hours as surge_pct
from demand_mart
join demand_fences using (province, district)
where demand > fence
