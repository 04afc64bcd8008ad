-- The last-arrived weather reading of every province and hour.
with timed as (
    select *, try_strptime(observed_at, '%Y-%m-%d %H:%M') as moment
    from weather_obs
    where province is not null and regexp_full_match(observed_at, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):\d{2}')
)
select province, moment::date as obs_date, hour(moment)::int as obs_hour, obs_id,
    count(*) over same_hour as readings,
    case when isfinite(temp_c) then temp_c end as temp_c,
    case when isfinite(rain_mm) then rain_mm else 0 end as rain_mm,
    case when isfinite(snow_cm) then snow_cm else 0 end as snow_cm
from timed
where year(moment) > 0
window same_hour as (partition by province, date_trunc('hour', moment))
qualify obs_id = max(obs_id) over same_hour
