-- Household statistics per district.
select district, count(*) as complexes, avg(households) as mean_households,
    quantile_cont(households, 0.5) as median_households, min(households) as min_households,
    max(households) as max_households, stddev_pop(households) as std_households,
    quantile_cont(households, 0.25) as q1, quantile_cont(households, 0.75) as q3
from counted_complexes
group by district
