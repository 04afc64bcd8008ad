-- The stored mart holds every mart row.
select * from demand_mart
