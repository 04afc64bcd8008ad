-- Each reply's status and point.
with parsed as (
    select *,
        case when json_valid(reply_body) then case when json_type(reply_body) = 'OBJECT' then reply_body end end as body
    from geocode_replies
), spelled as (
    select *, json_array_length(body, '$.addresses') as entries,
        json_extract_string(body, '$.addresses[0].y') as y, json_extract_string(body, '$.addresses[0].x') as x,
        '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?' as number
    from parsed
)
select request_id, query_text, fetched_at,
    case
        when body is null then 'unreadable'
        when coalesce(entries, 0) = 0 then 'no_match'
        when regexp_full_match(y, number) and regexp_full_match(x, number)
            and abs(try_cast(y as double)) <= 90 and abs(try_cast(x as double)) <= 180 then 'ok'
        else 'bad_point'
    end as status,
    case when body is not null then coalesce(entries, 0)::int end as candidates,
    case when status = 'ok' then try_cast(y as double) end as lat,
    case when status = 'ok' then try_cast(x as double) end as lon
from spelled
