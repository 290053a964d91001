-- uses: series_lines
SELECT week_start, store_number, category_name,
       count(*) FILTER (on_time) AS closed_lines,
       sum(if(on_time, dollars, 0))::DECIMAL(18, 2) AS closed_sales,
       count(*) FILTER (NOT on_time) AS late_lines,
       sum(if(on_time, 0, dollars))::DECIMAL(18, 2) AS late_sales
FROM (SELECT *, loaded_at < week_start + INTERVAL 14 DAY AS on_time FROM series_lines)
GROUP BY ALL
