-- Silhouettes with the neighbourhoods of a district as clusters.
with means as (
    select a.complex_id, district, a.dong, a.weight, b.dong as measured,
        avg(sqrt((a.lat - b.lat) ^ 2 + (a.lon - b.lon) ^ 2)) as mean
    from household_weight_scaling a
    join household_weight_scaling b using (district)
    where a.complex_id != b.complex_id
    group by all
), scored as (
    select complex_id, district, dong, weight, min(mean) filter (measured = dong) as own,
        min(mean) filter (measured != dong) as rival,
        coalesce((rival - own) / nullif(greatest(own, rival), 0), 0) as silhouette
    from means
    group by complex_id, district, dong, weight
)
select complex_id, district, dong, silhouette,
    sum(weight * silhouette) over same_district / sum(weight) over same_district as district_score
from scored
where rival is not null
window same_district as (partition by district)
