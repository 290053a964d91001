-- uses: newest
SELECT forecast_date, store_number, category_name, forecast_value, standard_error, issued_at
FROM newest
