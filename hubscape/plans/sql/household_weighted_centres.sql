-- One default station per neighbourhood.
select district, dong, row_number() over (order by min(complex_id)) - 1 as station_id, count(*) as complexes,
    sum(g.households)::bigint as households, count(*) >= 3 as weighted,
    if(weighted, sum(g.households * g.lat) / nullif(sum(g.households), 0), avg(g.lat)) as lat,
    if(weighted, sum(g.households * g.lon) / nullif(sum(g.households), 0), avg(g.lon)) as lon
from apartment_geocode g
group by district, dong
