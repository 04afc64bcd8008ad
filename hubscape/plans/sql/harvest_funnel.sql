-- What became of every crawled card.
with kept as (
    select distinct search_area, store_name, crawl_rank as kept_rank
    from store_harvest
    join crawl_categories using (category)
)
select coalesce(l.search_area, '') as search_area,
    case
        when coalesce(l.search_area, '') = '' then 'no_area'
        when crawl_rank is null then 'unknown_category'
        when store_name is null then 'no_name'
        when kept_rank < crawl_rank then 'seen_before'
        when coalesce(store_id, 0) = 0 then 'no_id'
        when address is null then 'no_address'
        when not contains(address, l.search_area) then 'outside_area'
        else 'kept'
    end as outcome,
    count(*) as listings, count(distinct store_name) as distinct_names
from trimmed_listings l
left join kept using (search_area, store_name)
group by 1, 2
