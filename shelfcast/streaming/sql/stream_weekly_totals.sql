-- uses: series_lines
SELECT *,
       EXISTS (FROM holiday_dates WHERE holiday_date - week_start BETWEEN 0 AND 6)::INT
           AS has_holiday,
       list_has_any([day(week_start + n::INT) FOR n IN range(7)], [1, 15])::INT AS has_payday
FROM (
    SELECT week_start, store_number, category_name, sum(dollars)::DECIMAL(18, 2) AS weekly_sales,
           count(*) AS line_count
    FROM series_lines GROUP BY ALL
)
