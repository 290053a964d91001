-- uses: aligned
SELECT category_name, issued_at, count(*) AS forecasts,
       count(*) FILTER (actual_sales < forecast_value - margin) AS below_count,
       count(*) FILTER (actual_sales > forecast_value + margin) AS above_count,
       (forecasts - below_count - above_count) / forecasts AS coverage,
       avg(2 * margin) AS mean_width
FROM aligned
WHERE margin IS NOT NULL
GROUP BY category_name, issued_at
