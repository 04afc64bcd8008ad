-- The qualifying listings in the first category of their name.
select listing_id, search_area, category, store_name, address,
    'https://stores.example/mobile/#/' || store_id || '/' as url
from trimmed_listings
where crawl_rank is not null and store_name is not null and search_area != '' and store_id != 0
    and contains(address, search_area)
qualify rank() over (partition by search_area, store_name order by crawl_rank) = 1
