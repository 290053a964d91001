-- uses: logged
WITH runs AS (
    SELECT DISTINCT ON (store_number, category_name, forecast_date, issued_at) *
    FROM logged ORDER BY forecast_timestamp DESC
)
SELECT now.forecast_date, now.store_number, now.category_name, now.issued_at, now.forecast_value,
       earlier.issued_at AS previous_issued_at, earlier.forecast_value AS previous_value,
       now.forecast_value - earlier.forecast_value AS revision,
       abs(revision) > 1.6448536269514722e0 * earlier.standard_error AS is_large
FROM runs now
ASOF JOIN runs earlier
       ON now.store_number = earlier.store_number AND now.category_name = earlier.category_name
      AND now.forecast_date = earlier.forecast_date AND now.issued_at > earlier.issued_at
