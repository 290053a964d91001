-- uses: benchmarks, training
WITH changes AS (
    SELECT *, y - lag(y) OVER (PARTITION BY store_number, category_name ORDER BY t) AS change
    FROM training
), usual AS (
    SELECT store_number, category_name, avg(abs(change)) AS usual_change FROM changes GROUP BY ALL
)
SELECT store_number, category_name, method_name, avg(abs(actual - forecast)) / 5200 AS mae,
       100 * avg(abs(actual - forecast) / actual) FILTER (actual != 0) AS mape_pct,
       mae / nullif(usual_change, 0) AS mase
FROM benchmarks JOIN usual USING (store_number, category_name)
WHERE origin = 405
GROUP BY store_number, category_name, method_name, usual_change
