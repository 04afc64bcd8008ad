-- Stores within ten minutes of each neighbourhood's homes. The limit spans less than 0.008 degrees of latitude.
with reached as (
    select complex_id, count(*) as stores
    from apartment_geocode a
    join store_map_export b on b.lat between a.lat - 0.008 and a.lat + 0.008
    where 2 * 6371.0088 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) <= (10 / 60) * 15 / (1.35 * 2.22)
    group by complex_id
)
select district, dong, count(*) as complexes, sum(g.households)::bigint as households,
    count(stores) as covered_complexes,
    coalesce(sum(g.households) filter (stores > 0), 0)::bigint as covered_households,
    100 * covered_households / nullif(sum(g.households), 0) as covered_pct, avg(coalesce(stores, 0)) as mean_stores
from apartment_geocode g
left join reached using (complex_id)
group by district, dong
