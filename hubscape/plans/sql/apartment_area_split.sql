-- Complexes under every search area that their address mentions.
select search_area, complex_id, complex_name, case when isfinite(households) then households end as households
from apartment_complexes
join (select distinct search_area from crawl_listings where search_area != '') on contains(address, search_area)
