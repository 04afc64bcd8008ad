-- Correlation of each factor with demand, per district.
with paired as (
    select province, district, demand,
        unnest(['temp_c', 'rain_mm', 'snow_cm', 'visibility_10m', 'outdoor_index', 'is_holiday', 'is_peak']) as feature,
        unnest([temp_c, rain_mm, snow_cm, visibility_10m, outdoor_index, is_holiday, is_peak]) as v
    from demand_features_base
)
select province, district, feature, count(v) as n,
    case when count(distinct v) > 1 and count(distinct demand) filter (v is not null) > 1
        then corr(v, demand) end as correlation
from paired
group by province, district, feature
