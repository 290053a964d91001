-- uses: benchmarks
WITH scores AS (
    SELECT store_number, category_name, method_name, preference, sum(abs(actual - forecast)) AS miss
    FROM benchmarks WHERE origin = 393 GROUP BY ALL
), winners AS (
    SELECT DISTINCT ON (store_number, category_name) * FROM scores ORDER BY miss, preference
)
SELECT DATE '2024-09-30' + 7 * step::INT AS forecast_date, store_number, category_name, method_name,
       miss / 12 / 5200 AS validation_mae, forecast / 5200 AS forecast_value
FROM winners JOIN benchmarks USING (store_number, category_name, method_name)
WHERE origin = 405
