-- Crawled cards with trimmed texts and the rank of their category.
select listing_id, search_area, category, crawl_rank, store_id,
    nullif(regexp_replace(store_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') as store_name,
    nullif(regexp_replace(address, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') as address
from crawl_listings
left join crawl_categories using (category)
