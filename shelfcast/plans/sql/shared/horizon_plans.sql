-- Planned flags, marked by whether they are for a published week and whether they are usable.
SELECT *,
       coalesce(isodow(week_start) = 1 AND week_start BETWEEN '2025-01-06' AND '2025-03-24', false)
           AS in_horizon,
       coalesce(has_holiday IN (0, 1) AND has_payday IN (0, 1), false) AS is_usable,
       count(*) OVER (PARTITION BY store_number, category_name, week_start) AS copies
FROM regressor_plans
