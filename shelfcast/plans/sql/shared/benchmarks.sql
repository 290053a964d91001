-- Each benchmark's forecasts from weeks 393 and 405, in 52nds of a cent so that ties are exact.
-- uses: all_weeks
WITH series AS (
    SELECT store_number, category_name, list(52 * cents ORDER BY t) AS v
    FROM all_weeks
    WHERE opened <= '2024-09-30'
    GROUP BY ALL
), steps AS (
    SELECT *, unnest(range(1, 13)) AS step FROM (SELECT *, unnest([393, 405]) AS origin FROM series)
)
SELECT store_number, category_name, origin, step, v[origin + step] AS actual,
       unnest([1, 2, 3]) AS preference,
       unnest(['last_value', 'mean_52', 'seasonal_naive']) AS method_name,
       unnest([v[origin], list_sum(v[origin - 51:origin]) / 52, v[origin + step - 52]]) AS forecast
FROM steps
