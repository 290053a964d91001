-- uses: logged
SELECT store_number, category_name, issued_at, forecast_timestamp, forecast_date,
       round(forecast_value, 2) AS predicted_sales,
       round(forecast_value - margin, 2) AS lower_90, round(forecast_value + margin, 2) AS upper_90
FROM logged
