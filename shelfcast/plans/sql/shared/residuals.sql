-- What the regression leaves of each week, beside the week before and the series' AR(1) slope.
-- uses: regressions
WITH left_over AS (
    SELECT *, y - intercept - holiday_effect * has_holiday - payday_effect * has_payday AS u
    FROM histories JOIN regressions USING (store_number, category_name, cutoff_week)
), paired AS (
    SELECT *, lag(u) OVER (PARTITION BY store_number, category_name, cutoff_week ORDER BY t) AS u1
    FROM left_over
)
SELECT *, greatest(-0.99, least(0.99,
              coalesce(sum(u * u1) OVER fit / nullif(sum(u1 * u1) OVER fit, 0), 0))) AS phi
FROM paired
WINDOW fit AS (PARTITION BY store_number, category_name, cutoff_week)
