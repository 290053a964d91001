-- Whole weeks with their flags; t counts from 1 and is 405 at the cutoff.
-- uses: calendar_days
SELECT week_start, (week_start - DATE '2017-01-02') // 7 + 1 AS t,
       max(is_holiday) AS has_holiday, max(is_payday) AS has_payday
FROM calendar_days
GROUP BY week_start
HAVING count(*) = 7
