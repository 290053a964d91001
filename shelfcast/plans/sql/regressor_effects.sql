-- uses: residuals
SELECT store_number, category_name, intercept, holiday_effect, payday_effect,
       1 - avg(u * u) / nullif(var_pop(y), 0) AS r_squared
FROM residuals
WHERE cutoff_week = '2024-09-30'
GROUP BY ALL
