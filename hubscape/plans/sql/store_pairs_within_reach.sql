-- Pairs of stores at most ten minutes apart. The limit spans less than 0.008 degrees of latitude.
select a.entry_id as entry_a, b.entry_id as entry_b,
    2 * 6371.0088 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) as distance_km,
    60 * distance_km * 1.35 * 2.22 / 15 as minutes
from store_map_export a
join store_map_export b on b.lat between a.lat - 0.008 and a.lat + 0.008
where a.entry_id < b.entry_id and distance_km <= (10 / 60) * 15 / (1.35 * 2.22)
