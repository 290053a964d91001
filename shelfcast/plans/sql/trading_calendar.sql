-- uses: calendar_days
WITH days AS (
    SELECT date, is_weekend, is_sunday, is_holiday, is_payday,
           month(date)::INT AS month, year(date)::INT AS year,
           count(DISTINCT store_number) AS active_stores, count(line_id) AS line_count,
           coalesce(sum(sale_dollars), 0)::DECIMAL(18, 2) AS total_sales
    FROM calendar_days LEFT JOIN invoice_lines USING (date)
    WHERE year(date) <= 2024
    GROUP BY ALL
)
SELECT *, median(line_count) OVER same_weekday AS usual_lines,
       line_count < usual_lines / 2 AND is_holiday = 0 AS is_thin
FROM days
WINDOW same_weekday AS (PARTITION BY isodow(date) ORDER BY date
                        ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)
