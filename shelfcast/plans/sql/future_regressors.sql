-- uses: kept_lines, calendar_days
SELECT date AS week_start, store_number, category_name,
       is_holiday AS has_holiday, (day(date) IN (1, 8, 15, 22))::INT AS has_payday
FROM (
    SELECT DATE '2025-01-06' + 7 * unnest(range(13))::INT AS date, *
    FROM (SELECT DISTINCT store_number, category_name FROM kept_lines WHERE is_modelled)
)
JOIN calendar_days USING (date)
