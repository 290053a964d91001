-- uses: year_lines, horizon_plans
WITH counted AS (
    SELECT store_number, category_name, coalesce(known, false) AS has_history,
           (12 - count(DISTINCT week_start) FILTER (in_horizon))::INT AS missing_weeks,
           (count(DISTINCT week_start) FILTER (in_horizon AND copies > 1))::INT AS repeated_weeks,
           (count(*) FILTER (in_horizon AND copies = 1 AND NOT is_usable))::INT AS invalid_weeks,
           count(*) FILTER (NOT in_horizon) AS ignored_rows
    FROM (SELECT DISTINCT store_number, category_name, true AS known FROM year_lines)
    FULL JOIN horizon_plans USING (store_number, category_name)
    GROUP BY ALL
)
SELECT *, has_history AND missing_weeks + repeated_weeks + invalid_weeks = 0 AS is_ready
FROM counted
