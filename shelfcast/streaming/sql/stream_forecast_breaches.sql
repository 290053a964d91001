-- uses: newest, series_lines
WITH weeks AS (
    SELECT week_start, store_number, category_name,
           coalesce(sum(dollars), 0)::DECIMAL(18, 2) AS actual_sales,
           forecast_value - margin AS lower_90, forecast_value + margin AS upper_90
    FROM (SELECT *, forecast_date AS week_start FROM newest WHERE isodow(forecast_date) = 1)
    LEFT JOIN series_lines USING (week_start, store_number, category_name)
    GROUP BY ALL
)
SELECT *, if(actual_sales < lower_90, 'below', 'above') AS breach
FROM weeks
WHERE actual_sales NOT BETWEEN lower_90 AND upper_90
