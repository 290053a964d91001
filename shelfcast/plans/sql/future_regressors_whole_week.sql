-- uses: year_lines, calendar_weeks
SELECT week_start, store_number, category_name, has_holiday, has_payday,
       has_holiday != is_holiday OR has_payday != (day(date) IN (1, 8, 15, 22))::INT AS rules_differ
FROM (
    SELECT DATE '2025-01-06' + 7 * unnest(range(13))::INT AS date, *
    FROM (SELECT DISTINCT store_number, category_name FROM year_lines)
)
JOIN calendar_days USING (date)
JOIN calendar_weeks USING (week_start)
