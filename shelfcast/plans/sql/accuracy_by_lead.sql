-- uses: aligned
SELECT category_name, lead_weeks, count(*) AS forecasts, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse, avg(miss) AS bias,
       100 * sum(abs(miss)) / nullif(sum(abs(actual_sales)), 0) AS wape_pct
FROM (
    SELECT *, forecast_value - actual_sales AS miss,
           (1 + (forecast_date - date_trunc('week', issued_at)::DATE) // 7)::INT AS lead_weeks
    FROM aligned
)
GROUP BY lead_weeks, ROLLUP (category_name)
