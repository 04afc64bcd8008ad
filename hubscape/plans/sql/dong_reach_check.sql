-- The largest distance between two stores of each neighbourhood.
with measured as (
    select district, dong, count(distinct a.entry_id) as stores,
        max(2 * 6371.0088 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )))) as diameter_km
    from store_map_export a
    join store_map_export b using (district, dong)
    group by district, dong
)
select *, 60 * diameter_km * 1.35 * 2.22 / 15 as diameter_minutes,
    diameter_km > (10 / 60) * 15 / (1.35 * 2.22) as violates,
    count(*) filter (violates) over (partition by district) as district_violations,
    max(diameter_km) over (partition by district) as district_max_km
from measured
