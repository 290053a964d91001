-- uses: training
WITH changes AS (
    SELECT *, y - lag(y) OVER (PARTITION BY store_number, category_name ORDER BY t) AS change
    FROM training
), walks AS (
    SELECT store_number, category_name, arg_max(y, t) AS latest, avg(change) AS drift,
           stddev_pop(change) AS sigma
    FROM changes GROUP BY ALL
)
SELECT store_number, category_name, step, DATE '2024-09-30' + 7 * step AS forecast_date,
       latest + step * drift AS forecast_value, sigma * sqrt(step) AS standard_error,
       forecast_value - 1.6448536269514722e0 * standard_error AS lower_90,
       forecast_value + 1.6448536269514722e0 * standard_error AS upper_90
FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM walks)
