-- The weeks of the chosen years, flagged only by their days within those years.
-- uses: calendar_days
SELECT week_start, max(is_holiday) AS has_holiday, max(is_payday) AS has_payday,
       count(*) AS days_in_week
FROM calendar_days
WHERE year(date) <= 2024
GROUP BY week_start
