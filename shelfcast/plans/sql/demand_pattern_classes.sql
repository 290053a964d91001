-- uses: training
WITH measured AS (
    SELECT store_number, category_name, count(*) FILTER (y > 0) AS demand_weeks,
           if(demand_weeks > 1, (max(t) FILTER (y > 0) - min(t) FILTER (y > 0))
               / (demand_weeks - 1),
              NULL) AS mean_interval,
           if(demand_weeks > 1, var_pop(y) FILTER (y > 0) / (avg(y) FILTER (y > 0)) ** 2, NULL)
               AS cv_squared
    FROM training
    GROUP BY store_number, category_name
)
SELECT *, CASE WHEN demand_weeks < 2 THEN 'too_few'
               WHEN mean_interval < 1.32 THEN if(cv_squared < 0.49, 'smooth', 'erratic')
               ELSE if(cv_squared < 0.49, 'intermittent', 'lumpy') END AS demand_class
FROM measured
