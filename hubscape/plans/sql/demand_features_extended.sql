-- The improved feature set.
select * replace (temp_c - 2.5 * rain_mm - 4 * snow_cm as outdoor_index),
    month(order_date)::int as month_num, day(order_date)::int as day_num,
    (isodow(order_date) - 1)::int as weekday_num, is_sat + is_sun as is_weekend,
    (order_hour in (11, 12, 13))::int as is_lunch, (order_hour in (17, 18, 19, 20))::int as is_dinner,
    (order_hour >= 21 or order_hour <= 3)::int as is_late_night,
    (rain_mm > 0)::int as has_rain, (snow_cm > 0)::int as has_snow,
    sin(2 * pi() * order_hour / 24) as hour_sin, cos(2 * pi() * order_hour / 24) as hour_cos,
    sin(2 * pi() * month_num / 12) as month_sin, cos(2 * pi() * month_num / 12) as month_cos,
    sin(2 * pi() * weekday_num / 7) as weekday_sin, cos(2 * pi() * weekday_num / 7) as weekday_cos,
    temp_c * rain_mm as temp_rain, temp_c * temp_c as temp_squared, -abs(temp_c - 17.5) as comfort,
    ln(1 + demand) as log_demand
from demand_features_base
