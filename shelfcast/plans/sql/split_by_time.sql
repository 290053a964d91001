-- uses: year_lines, cut_weeks
WITH amounts AS (
    SELECT week_start, store_number, category_name, dollars
    FROM year_lines WHERE date > '2017-01-01'
    UNION ALL
    SELECT DATE '2017-01-02' + 7 * unnest(range(418))::INT, *, 0
    FROM (SELECT DISTINCT store_number, category_name FROM year_lines)
)
SELECT if(week_start <= '2024-09-30', 'train', 'holdout') AS split,
       week_start, store_number, category_name, sum(dollars)::DECIMAL(18, 2) AS weekly_sales,
       has_holiday, has_payday
FROM amounts JOIN cut_weeks USING (week_start)
GROUP BY ALL
