-- Attempts, last status and current point of every address.
select query_text, count(*) as attempts, count(*) filter (status != 'ok') as failures,
    last(status order by fetched_at, r.request_id) as last_status, p.lat, p.lon
from geocode_reply_parse r
left join address_points p using (query_text)
group by query_text, p.lat, p.lon
