-- Map centres per layer and district, and per layer overall.
with layers as (
    select 'store' as layer, district, lat, lon from store_map_export
    union all
    select 'apartment', district, lat, lon from apartment_geocode
)
select layer, district, count(*) as points, avg(lat) as centre_lat, avg(lon) as centre_lon from layers group by all
union all
select layer, 'all districts', count(*), avg(lat), avg(lon) from layers group by layer
