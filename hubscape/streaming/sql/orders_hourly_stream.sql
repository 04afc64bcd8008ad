-- Once all reports have arrived, the stream holds their hourly totals.
select * from hourly_reports
