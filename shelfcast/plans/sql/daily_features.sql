-- uses: kept_lines, calendar_days
WITH amounts AS (
    SELECT date, store_number, canonical_name, category_name,
           sale_dollars, bottles_sold, volume_sold_liters
    FROM kept_lines
    UNION ALL
    SELECT DATE '2017-01-01' + unnest(range(2922))::INT, *, 0, 0, 0
    FROM (SELECT DISTINCT store_number, canonical_name, category_name FROM kept_lines)
)
SELECT date, store_number, canonical_name AS store_name, category_name,
       sum(sale_dollars)::DECIMAL(18, 2) AS daily_sales,
       sum(bottles_sold)::BIGINT AS daily_bottles,
       sum(volume_sold_liters)::DECIMAL(18, 2) AS daily_liters,
       is_weekend, is_sunday, is_holiday, is_payday,
       month(date)::INT AS month, year(date)::INT AS year
FROM amounts JOIN calendar_days USING (date)
GROUP BY ALL
