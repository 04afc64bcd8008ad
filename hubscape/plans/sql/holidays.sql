-- Days off in the study period.
select unnest([
    '2021-01-01', '2021-02-10', '2021-02-11', '2021-02-12', '2021-02-13',
    '2021-03-01', '2021-05-05', '2021-05-19', '2021-06-06'
])::date as holiday
