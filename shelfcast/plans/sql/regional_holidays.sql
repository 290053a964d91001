-- uses: training
SELECT week_start, store_number, category_name, weekly_sales,
       count(holiday_name)::INT AS holiday_count,
       coalesce(string_agg(holiday_name, ',' ORDER BY holiday_name), '') AS holiday_names
FROM training
LEFT JOIN (
    SELECT DISTINCT date_trunc('week', holiday_date)::DATE AS week_start, holiday_name
    FROM region_holidays WHERE holiday_region = 'US'
) USING (week_start)
GROUP BY ALL
