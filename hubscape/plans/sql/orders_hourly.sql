-- Valid reports summed per district and hour.
select province, district, order_date, order_hour, '음식' as sector, reports, demand
from hourly_reports
