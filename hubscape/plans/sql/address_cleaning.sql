-- Store and housing addresses under both cleaning rules.
with addresses as (
    select 'store' as source, entry_id as source_id, address from store_directory
    union all
    select 'apartment', complex_id, address from apartment_complexes
), split as (
    select *, regexp_extract_all(address, '[^\t-\r\x85\pZ]+') as words from addresses
)
select source, source_id, array_to_string(string_split(address, ' ')[1:5], ' ') as by_space,
    case when address is not null then coalesce(array_to_string(words[1:5], ' '), '') end as by_word,
    coalesce(words[2], '기타지역') as district, coalesce(words[3], '기타지역') as dong
from split
