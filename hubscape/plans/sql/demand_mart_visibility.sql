-- The mart hours that have a visibility reading.
select m.*, v.visibility_10m
from demand_mart m
join hourly_visibility v using (province, order_date, order_hour)
