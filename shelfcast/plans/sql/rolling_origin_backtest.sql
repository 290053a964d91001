-- uses: ar1_forecasts
SELECT store_number, category_name, cutoff_week, avg(abs(y - forecast_value)) AS mae,
       100 * avg(abs(y - forecast_value) / y) FILTER (y != 0) AS mape_pct
FROM ar1_forecasts JOIN all_weeks USING (store_number, category_name, week_start)
GROUP BY ALL
