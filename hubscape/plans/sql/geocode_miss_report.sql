-- Cleaned addresses without a point.
select source, if(source = 'store', by_space, by_word) as clean_address, count(*) as affected_rows,
    coalesce(max(h.attempts), 0) as attempts, coalesce(max(last_status), 'never_asked') as reason
from address_cleaning
left join address_history h on query_text = if(source = 'store', by_space, by_word)
where by_space is not null and lat is null
group by source, clean_address
