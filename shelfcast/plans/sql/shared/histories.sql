-- Each series as known at the backtest cutoffs and at the last complete week.
-- uses: all_weeks
SELECT *
FROM (
    SELECT *, unnest(['2024-01-22', '2024-04-15', '2024-07-08', '2024-09-30', '2024-12-23'])::DATE
                  AS cutoff_week
    FROM all_weeks
)
WHERE week_start <= cutoff_week AND opened <= cutoff_week
