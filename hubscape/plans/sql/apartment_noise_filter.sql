-- Complexes judged by their neighbourhood's nearest-neighbour distances.
select complex_id, g.district, g.dong, households, lat, lon,
    case when count(*) over same_dong >= 3 then distance_deg end as nearest_deg,
    case when count(*) over same_dong >= 3
        then greatest(quantile_cont(distance_deg, 0.9) over same_dong, 0.0015) end as radius_deg,
    coalesce(nearest_deg - radius_deg <= 1e-12, true) as kept
from apartment_geocode g
join apartment_nearest_neighbour using (complex_id)
window same_dong as (partition by g.district, g.dong)
