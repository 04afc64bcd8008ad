-- Valid reports summed per district and hour, with the arrival of the latest.
select province, district, parsed_date as order_date, order_hour, count(*) as reports,
    coalesce(sum(order_count), 0)::bigint as demand, max(received_at) as last_received_at
from judged_orders
where outcome = 'valid'
group by province, district, parsed_date, order_hour
