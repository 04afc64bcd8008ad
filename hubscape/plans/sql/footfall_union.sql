-- Both footfall layouts in one table.
with stacked as (
    select * replace (etl_ymd::varchar as etl_ymd) from footfall_archive
    union all by name
    select *, 2025 as file_year from footfall_latest
)
select file_year, regexp_replace(cty_nm, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') as district, etl_ymd, time_cd,
    case when isfinite(columns('.*cnt.*')) then columns('.*cnt.*') end as "\0"
from stacked
where district != ''
