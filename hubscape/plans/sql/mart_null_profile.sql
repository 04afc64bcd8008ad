-- Missing values per mart column.
with counted as (
    select count(*) as total_rows, [
        count(order_date), count(order_hour), count(weekday), count(temp_c), count(rain_mm), count(snow_cm),
        count(province), count(district), count(sector), count(demand)
    ] as filled
    from demand_mart
), layout (column_name, position, data_type) as (
    values ('order_date', 1, 'date'), ('order_hour', 2, 'int'), ('weekday', 3, 'string'), ('temp_c', 4, 'double'),
        ('rain_mm', 5, 'double'), ('snow_cm', 6, 'double'), ('province', 7, 'string'), ('district', 8, 'string'),
        ('sector', 9, 'string'), ('demand', 10, 'bigint')
)
select layout.*, total_rows, total_rows - filled[position] as null_rows,
    100 * null_rows / nullif(total_rows, 0) as null_pct
from layout, counted
