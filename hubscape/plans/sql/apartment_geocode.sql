-- The counted complexes that have a point.
select c.*, lat, lon
from counted_complexes c
join address_points on query_text = clean_address
