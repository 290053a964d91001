-- Twelve steps from each AR(1) model.
-- uses: ar1_models
SELECT *, intercept + holiday_effect * has_holiday + payday_effect * has_payday
          + phi ** step * last_residual AS forecast_value
FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM ar1_models)
JOIN calendar_weeks ON week_start = cutoff_week + 7 * step
