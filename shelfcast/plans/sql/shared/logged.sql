-- Distinct logged forecasts with their date and half the width of their 90% interval.
SELECT DISTINCT *, forecast_timestamp::DATE AS forecast_date,
       CASE WHEN standard_error >= 0 THEN 1.6448536269514722e0 * standard_error END AS margin
FROM forecast_log
