-- uses: regressions, horizon_plans
SELECT week_start AS forecast_date, store_number, category_name, intercept AS baseline_sales,
       has_holiday * holiday_effect + has_payday * payday_effect AS planned_lift,
       baseline_sales + planned_lift AS predicted_sales
FROM horizon_plans JOIN regressions USING (store_number, category_name)
WHERE cutoff_week = '2024-12-23' AND in_horizon AND is_usable AND copies = 1
QUALIFY count(*) OVER (PARTITION BY store_number, category_name) = 12
