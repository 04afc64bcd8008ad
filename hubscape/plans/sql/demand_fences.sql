-- Each district's demand quartiles and upper outlier fence.
select province, district, count(*) as hours, count(*) - count(temp_c) as missing_temp,
    quantile_cont(demand, 0.25) as q1, quantile_cont(demand, 0.75) as q3, q3 + 1.5 * (q3 - q1) as fence
from demand_mart
group by province, district
