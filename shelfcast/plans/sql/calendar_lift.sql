-- uses: year_lines, calendar_days
WITH flags AS (
    SELECT date, unnest(['is_weekend', 'is_sunday', 'is_holiday', 'is_payday']) AS flag_name,
           unnest([is_weekend, is_sunday, is_holiday, is_payday]) AS flag
    FROM calendar_days WHERE year(date) <= 2024
), counted AS (
    SELECT *, (sum(flag) OVER (PARTITION BY flag_name))::BIGINT AS flagged_days FROM flags
)
SELECT store_number, category_name, flag_name, flagged_days,
       sum(flag * dollars)::DOUBLE / nullif(flagged_days, 0) AS avg_flagged,
       sum((1 - flag) * dollars)::DOUBLE / nullif(2922 - flagged_days, 0) AS avg_other,
       avg_flagged / nullif(avg_other, 0) AS lift
FROM year_lines JOIN counted USING (date)
GROUP BY store_number, category_name, flag_name, flagged_days
