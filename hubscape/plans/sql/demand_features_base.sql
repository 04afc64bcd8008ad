-- The first feature set.
select province, district, order_date, order_hour, demand, temp_c, rain_mm, snow_cm, visibility_10m,
    (order_date in (select holiday from holidays))::int as is_holiday,
    (order_hour in (11, 12, 13, 17, 18, 19, 20))::int as is_peak,
    temp_c + 2.5 * rain_mm + 4 * snow_cm as outdoor_index,
    (weekday = '월요일')::int as is_mon, (weekday = '화요일')::int as is_tue, (weekday = '수요일')::int as is_wed,
    (weekday = '목요일')::int as is_thu, (weekday = '금요일')::int as is_fri, (weekday = '토요일')::int as is_sat,
    (weekday = '일요일')::int as is_sun
from demand_mart_visibility
