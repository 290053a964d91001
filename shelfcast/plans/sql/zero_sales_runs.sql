-- uses: training
SELECT store_number, category_name, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*)::INT AS zero_weeks,
       CASE WHEN count(*) = 405 THEN 'whole' WHEN min(t) = 1 THEN 'leading'
            WHEN max(t) = 405 THEN 'trailing' ELSE 'inner' END AS run_kind
FROM (
    SELECT *, t - rank() OVER (PARTITION BY store_number, category_name ORDER BY t) AS run
    FROM training WHERE y = 0
)
GROUP BY store_number, category_name, run
HAVING count(*) >= 8
