-- The last-arrived visibility reading of every province and hour.
with timed as (
    select *, try_strptime(observed_at, '%Y-%m-%d %H:%M') as moment
    from visibility_obs
    where regexp_full_match(observed_at, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):\d{2}')
)
select province, moment::date as order_date, hour(moment)::int as order_hour,
    case when isfinite(visibility_10m) then visibility_10m end as visibility_10m
from timed
where year(moment) > 0
qualify obs_id = max(obs_id) over (partition by province, date_trunc('hour', moment))
