-- The nearest other complex of the same neighbourhood.
select a.complex_id, a.district, a.dong, b.complex_id as neighbour_id,
    sqrt((a.lat - b.lat) ^ 2 + (a.lon - b.lon) ^ 2) as distance_deg
from apartment_geocode a
left join apartment_geocode b on a.district = b.district and a.dong = b.dong and a.complex_id != b.complex_id
qualify row_number() over (partition by a.complex_id order by distance_deg, neighbour_id) = 1
