-- uses: series_lines
SELECT date, store_number, category_name, count(*) AS line_count,
       sum(copies - 1)::BIGINT AS resent_rows, sum(dollars)::DECIMAL(18, 2) AS daily_sales
FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM series_lines GROUP BY ALL)
GROUP BY ALL
