-- uses: aligned
SELECT store_number, category_name, issued_at, forecast_timestamp, forecast_date AS week_start,
       actual_sales, forecast_value, actual_sales - forecast_value AS forecast_error
FROM aligned
