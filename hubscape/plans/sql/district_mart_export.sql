-- The mart of the study district.
select * from demand_mart where district = '누리솔구'
