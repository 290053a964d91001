-- uses: newest
SELECT forecast_date, rollup_level, store AS store_number, category AS category_name,
       count(*) AS series_count, sum(forecast_value) AS forecast_value,
       sqrt(sum(standard_error ** 2)) AS standard_error,
       count(*) - count(standard_error) AS missing_errors
FROM (
    SELECT *, unnest(['store', 'category', 'total']) AS rollup_level,
           unnest([store_number, NULL, NULL]) AS store,
           unnest([NULL, category_name, NULL]) AS category
    FROM newest
)
GROUP BY ALL
