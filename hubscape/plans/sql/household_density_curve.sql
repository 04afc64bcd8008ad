-- A Gaussian density curve of 200 points per district.
with grid as (
    select district, count(*) as n, min(households) as lo, max(households) as hi,
        stddev_samp(households) * pow(count(*), -0.2) as bandwidth, unnest(range(200))::int as grid_index
    from counted_complexes
    group by district
    having lo < hi
), placed as (
    select *, lo + grid_index * (hi - lo) / 199 as x from grid
)
select district, grid_index, x, bandwidth,
    avg(exp(-pow((x - households) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) as density,
    density * n * (hi - lo) / 30 as height
from placed
join counted_complexes using (district)
group by district, grid_index, x, bandwidth, n, lo, hi
