-- uses: ar1_forecasts
SELECT *, forecast_value - 1.6448536269514722e0 * standard_error AS prediction_interval_lower_bound,
       forecast_value + 1.6448536269514722e0 * standard_error AS prediction_interval_upper_bound
FROM (
    SELECT store_number, category_name, step, week_start::TIMESTAMP AS forecast_timestamp,
           forecast_value,
           sqrt(sum(sigma2 * phi ** (2 * step - 2))
                    OVER (PARTITION BY store_number, category_name ORDER BY step)) AS standard_error
    FROM ar1_forecasts
    WHERE cutoff_week = '2024-09-30'
)
