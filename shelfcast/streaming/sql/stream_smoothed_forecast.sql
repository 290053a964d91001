-- uses: series_lines
WITH aged AS (
    SELECT *, max(week_start) OVER () AS last_week, (last_week - week_start) // 7 AS age,
           week_start = min(week_start) OVER (PARTITION BY store_number, category_name) AS is_first
    FROM series_lines
)
SELECT store_number, category_name, max(age) + 1 AS weeks_seen, last_week + 7 AS forecast_date,
       sum(dollars::DOUBLE * if(is_first, 1, 0.2) * 0.8 ** age) AS forecast_value
FROM aged
GROUP BY ALL
