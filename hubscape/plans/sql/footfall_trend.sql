-- The straight line through four yearly totals, whose years have mean 2023.5 and sum of squares 5.
select district, max(total) filter (file_year = 2025) as total_2025,
    sum((file_year - 2023.5) * total) / 5 as slope, avg(total) + 2.5 * slope as forecast_2026,
    forecast_2026 / nullif(total_2025, 0) as growth_ratio, 100 * (growth_ratio - 1) as growth_pct
from footfall_yearly_totals
group by district
