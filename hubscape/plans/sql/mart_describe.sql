-- Descriptive statistics per district and measure.
with measured as (
    select province, district, unnest(['demand', 'temp_c', 'rain_mm', 'snow_cm']) as measure,
        unnest([demand::double, temp_c, rain_mm, snow_cm]) as v
    from demand_mart
)
select province, district, measure, count(v) as n, avg(v) as mean_value, stddev_samp(v) as std_value,
    min(v) as min_value, quantile_cont(v, 0.25) as q25, quantile_cont(v, 0.5) as q50,
    quantile_cont(v, 0.75) as q75, max(v) as max_value
from measured
group by all
