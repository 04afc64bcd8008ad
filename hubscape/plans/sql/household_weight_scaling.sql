-- Households scaled to weights within each neighbourhood.
select complex_id, district, dong, households, lat, lon,
    coalesce(
        0.15 + 0.85 * (households - min(households) over same_dong)
            / nullif(max(households) over same_dong - min(households) over same_dong, 0),
        0.5
    ) as weight
from apartment_noise_filter
where kept
window same_dong as (partition by district, dong)
