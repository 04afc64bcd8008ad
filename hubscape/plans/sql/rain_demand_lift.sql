-- Mean demand in rainy and dry hours.
select province, district, count(*) filter (rain_mm > 0) as rainy_hours, count(*) filter (rain_mm = 0) as dry_hours,
    avg(demand) filter (rain_mm > 0) as rainy_mean, avg(demand) filter (rain_mm = 0) as dry_mean,
    100 * (rainy_mean - dry_mean) / nullif(dry_mean, 0) as lift_pct
from demand_mart
group by province, district
