-- Thirty equal bins per district; the last one includes its upper edge.
with bins as (
    select district, unnest(range(30))::int as bin,
        min_households - if(min_households = max_households, 0.5, 0) as lo,
        max_households + if(min_households = max_households, 0.5, 0) as hi
    from household_statistics
)
select b.district, bin, lo + bin * (hi - lo) / 30 as bin_low, lo + (bin + 1) * (hi - lo) / 30 as bin_high,
    count(households) as complexes
from bins b
left join counted_complexes c on c.district = b.district and 30 * (households - lo) >= bin * (hi - lo)
    and (30 * (households - lo) < (bin + 1) * (hi - lo) or bin = 29)
group by b.district, bin, lo, hi
