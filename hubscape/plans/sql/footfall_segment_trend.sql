-- A trend for every district, time band and measure.
with totals as (
    select district, time_cd, measure, file_year, sum(people) as total
    from (unpivot (select * from footfall_union) on columns('cnt') into name measure value people)
    where time_cd is not null and file_year between 2022 and 2025
    group by all
)
select district, time_cd, measure, count(*)::int as years, arg_max(total, file_year) as latest_total,
    case when count(*) > 1 then regr_slope(total, file_year) end as slope,
    avg(total) + slope * (2026 - avg(file_year)) as forecast_2026
from totals
group by district, time_cd, measure
