-- The latest year's rows scaled by their district's growth.
select district, replace(etl_ymd, '2025', '2026') as etl_ymd, time_cd,
    round_even(columns('.*cnt.*') * growth_ratio * 100, 0) / 100 as "\0"
from footfall_union
join footfall_trend using (district)
where file_year = 2025
