-- Once both feeds have arrived, the stream holds the whole mart.
select * from demand_mart
