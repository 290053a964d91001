-- The current forecast of each series and date.
-- uses: logged
SELECT DISTINCT ON (store_number, category_name, forecast_date) *
FROM logged
ORDER BY issued_at DESC, forecast_timestamp DESC
