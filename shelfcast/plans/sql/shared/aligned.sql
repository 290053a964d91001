-- Logged forecasts for complete weeks of known series, with those weeks' sales.
-- uses: logged, year_lines
SELECT *, coalesce(sales, 0)::DECIMAL(18, 2) AS actual_sales
FROM logged
SEMI JOIN year_lines USING (store_number, category_name)
LEFT JOIN (
    SELECT store_number, category_name, week_start AS forecast_date, sum(dollars) AS sales
    FROM year_lines GROUP BY ALL
) USING (store_number, category_name, forecast_date)
WHERE isodow(forecast_date) = 1 AND forecast_date BETWEEN '2017-01-02' AND '2024-12-23'
