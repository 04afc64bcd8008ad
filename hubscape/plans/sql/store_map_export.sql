-- The stores that have a point.
select entry_id, store_name, by_space as clean_address, district, dong, lat, lon
from store_directory
join address_cleaning on source = 'store' and source_id = entry_id
join address_points on query_text = by_space
