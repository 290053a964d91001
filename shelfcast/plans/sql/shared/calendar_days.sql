-- Every day from the first chosen year through the coming one, with its flags.
SELECT date, date_trunc('week', date)::DATE AS week_start,
       (isodow(date) >= 6)::INT AS is_weekend,
       (isodow(date) = 7)::INT AS is_sunday,
       (date IN (SELECT holiday_date FROM holiday_dates))::INT AS is_holiday,
       (day(date) IN (1, 15))::INT AS is_payday
FROM (SELECT range::DATE AS date FROM range(DATE '2017-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
