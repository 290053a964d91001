-- uses: training
WITH demands AS (
    SELECT store_number, category_name, y, t - lag(t, 1, 0) OVER series AS gap,
           if(rank() OVER series = 1, 1, 0.1)
           * 0.9 ** (count(*) OVER (PARTITION BY store_number, category_name) - rank() OVER series)
               AS weight
    FROM training
    WHERE y > 0
    WINDOW series AS (PARTITION BY store_number, category_name ORDER BY t)
)
SELECT store_number, category_name, count(y) AS demand_weeks, sum(weight * y) AS smoothed_size,
       sum(weight * gap) AS smoothed_interval,
       coalesce(smoothed_size / smoothed_interval, 0) AS weekly_rate
FROM (SELECT DISTINCT store_number, category_name FROM training)
LEFT JOIN demands USING (store_number, category_name)
GROUP BY store_number, category_name
