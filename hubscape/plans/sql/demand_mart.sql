-- Hourly orders beside the weather of their province.
select o.order_date, o.order_hour,
    ['월요일', '화요일', '수요일', '목요일', '금요일', '토요일', '일요일'][isodow(o.order_date)] as weekday,
    w.temp_c, w.rain_mm, w.snow_cm, o.province, o.district, o.sector, o.demand
from orders_hourly o
join weather_clean w on w.province = o.province and w.obs_date = o.order_date and w.obs_hour = o.order_hour
