-- Least squares on both flags per series and cutoff, by Cramer's rule.
-- uses: histories
WITH centred AS (
    SELECT *, (cents - avg(cents)
               OVER (PARTITION BY store_number, category_name, cutoff_week)) / 100
                  AS deviation
    FROM histories
), moments AS (
    SELECT store_number, category_name, cutoff_week,
           avg(cents) / 100 AS mean_y, avg(has_holiday) AS mean_h, avg(has_payday) AS mean_p,
           var_pop(has_holiday) AS hh, var_pop(has_payday) AS pp,
           covar_pop(has_holiday, has_payday) AS hp,
           avg(has_holiday * deviation) AS hy, avg(has_payday * deviation) AS py
    FROM centred
    GROUP BY ALL
)
SELECT store_number, category_name, cutoff_week,
       CASE WHEN hh * pp - hp * hp > 1e-12 THEN (hy * pp - py * hp) / (hh * pp - hp * hp) ELSE 0 END
           AS holiday_effect,
       (py - holiday_effect * hp) / pp AS payday_effect,
       mean_y - holiday_effect * mean_h - payday_effect * mean_p AS intercept
FROM moments
