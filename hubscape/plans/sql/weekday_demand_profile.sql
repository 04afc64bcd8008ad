-- Mean demand for all seven weekdays of each district.
with week as (
    select province, district, unnest(range(7))::int as weekday_num,
        unnest(['월요일', '화요일', '수요일', '목요일', '금요일', '토요일', '일요일']) as weekday
    from (select distinct province, district from demand_mart)
)
select province, district, weekday_num, weekday, count(demand) as hours, sum(demand) / hours as mean_demand,
    row_number() over (
        partition by province, district order by mean_demand desc nulls last, weekday_num
    )::int as demand_rank
from week
left join demand_mart using (province, district, weekday)
group by province, district, weekday_num, weekday
