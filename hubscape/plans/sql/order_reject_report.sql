-- Reports per day of arrival and outcome.
select received_at::date as received_date, outcome, count(*) as reports,
    coalesce(sum(order_count), 0)::bigint as order_total,
    count(*) filter (
        case when outcome = 'valid' then received_at > parsed_date + to_hours(order_hour + 24) end
    ) as late_reports
from judged_orders
group by all
