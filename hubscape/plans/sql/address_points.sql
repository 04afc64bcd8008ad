-- The latest successful reply of every address.
select query_text, request_id, lat, lon
from geocode_reply_parse
where status = 'ok'
qualify row_number() over (partition by query_text order by fetched_at desc, request_id desc) = 1
