-- uses: series_lines
WITH series AS (
    SELECT store_number, category_name, count(DISTINCT date) AS observed_dates,
           count(*) - count(DISTINCT date) AS duplicate_rows,
           count(DISTINCT date) FILTER (date != week_start) AS off_grid_dates,
           (max(week_start) - min(week_start)) // 7 + 1 - count(DISTINCT week_start)
               AS missing_weeks
    FROM series_lines GROUP BY ALL
), gaps AS (
    SELECT store_number, category_name,
           date - lag(date) OVER (PARTITION BY store_number, category_name ORDER BY date) AS gap
    FROM (SELECT DISTINCT store_number, category_name, date FROM series_lines)
), typical AS (
    SELECT store_number, category_name, max(gap)::INT AS longest_gap_days,
           first(gap ORDER BY times DESC, gap)::INT AS usual_gap_days
    FROM (SELECT *, count(*) AS times FROM gaps WHERE gap IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, duplicate_rows = 0 AND off_grid_dates = 0 AND missing_weeks = 0 AS is_regular
FROM series LEFT JOIN typical USING (store_number, category_name)
