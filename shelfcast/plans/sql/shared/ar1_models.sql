-- The regression with AR(1) errors per series and cutoff.
-- uses: residuals
SELECT store_number, category_name, cutoff_week, intercept, holiday_effect, payday_effect, phi,
       avg((u - phi * u1) ** 2) AS sigma2, arg_max(u, t) AS last_residual
FROM residuals
GROUP BY ALL
