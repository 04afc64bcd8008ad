-- The housing complexes that have a number of households.
select complex_id, complex_name, by_word as clean_address, district, dong, trunc(households)::bigint as households
from (select * from apartment_complexes where isfinite(households))
join address_cleaning on source = 'apartment' and source_id = complex_id
