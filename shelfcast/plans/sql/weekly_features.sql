-- uses: kept_lines, cut_weeks
WITH amounts AS (
    SELECT week_start, store_number, category_name, dollars FROM kept_lines
    UNION ALL
    SELECT DATE '2016-12-26' + 7 * unnest(range(419))::INT, *, 0
    FROM (SELECT DISTINCT store_number, category_name FROM kept_lines)
)
SELECT week_start, store_number, category_name, sum(dollars)::DECIMAL(18, 2) AS weekly_sales,
       has_holiday, has_payday, days_in_week
FROM amounts JOIN cut_weeks USING (week_start)
GROUP BY ALL
