-- The mean of the actuals is rounded in whole cents, because it often ends on exactly half of one.
-- uses: aligned
WITH scored AS (
    SELECT store_number, category_name, issued_at, count(*) AS n,
           avg(abs(actual_sales - forecast_value) / actual_sales) FILTER (actual_sales != 0)
               AS miss,
           (100 * sum(actual_sales))::BIGINT AS cents, avg(forecast_value) AS predicted
    FROM aligned
    WHERE forecast_date >= '2024-10-07'
    GROUP BY ALL
)
SELECT store_number, category_name, issued_at, round(100 * miss, 2) AS mape_pct,
       sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS avg_actual_sales,
       round(predicted, 2) AS avg_predicted_sales, n AS weeks_evaluated
FROM scored
