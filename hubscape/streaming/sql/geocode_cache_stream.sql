-- Once all replies have arrived, the stream holds the history of every address.
select * from address_history
