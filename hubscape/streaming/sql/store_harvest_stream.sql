-- Once all cards have arrived, the stream holds the whole harvest.
select * from store_harvest
