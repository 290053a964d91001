-- uses: series_lines
SELECT date, store_number, category_name, sum(dollars)::DECIMAL(18, 2) AS daily_sales,
       coalesce(sum(bottles_sold), 0)::BIGINT AS daily_bottles,
       coalesce(sum(volume_sold_liters), 0)::DECIMAL(18, 2) AS daily_liters,
       count(*) AS line_count, max(loaded_at) AS last_loaded_at
FROM series_lines
GROUP BY ALL
