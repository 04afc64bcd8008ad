-- People per district in each year of the trend.
with years as (
    select district, unnest([2022, 2023, 2024, 2025]) as file_year from (select distinct district from footfall_union)
), totals as (
    select district, file_year, count(*) as source_rows, sum(list_sum([*columns('cnt')])) as total
    from footfall_union
    group by district, file_year
)
select district, file_year, coalesce(source_rows, 0) as source_rows, coalesce(total, 0) as total
from years
left join totals using (district, file_year)
