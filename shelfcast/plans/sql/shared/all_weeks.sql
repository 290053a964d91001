-- Every series in each complete week of the chosen years; opened is its first week with a line.
-- uses: series_lines, calendar_weeks
WITH sold AS (
    SELECT store_number, category_name, week_start, sum(dollars) AS sales
    FROM series_lines
    WHERE week_start BETWEEN '2017-01-02' AND '2024-12-23'
    GROUP BY ALL
), series AS (
    SELECT store_number, category_name, min(week_start) AS opened FROM sold GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(1, 418)) AS t FROM series
)
SELECT * EXCLUDE (sales), coalesce(sales, 0)::DECIMAL(18, 2) AS weekly_sales,
       coalesce(100 * sales, 0)::BIGINT::DOUBLE AS cents, cents / 100 AS y
FROM grid
JOIN calendar_weeks USING (t)
LEFT JOIN sold USING (store_number, category_name, week_start)
