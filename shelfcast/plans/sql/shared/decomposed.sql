-- Trend and season in dollars, of the raw weeks ('raw') and of the despiked, rebased ones.
-- uses: rebased
WITH inputs AS (
    SELECT *, if(input = 'raw', cents, adjusted) / 100 AS x, ((t - 1) % 52)::INT AS phase
    FROM rebased
), trends AS (
    SELECT *, CASE WHEN t BETWEEN 27 AND 379 THEN (sum(x) OVER wide + sum(x) OVER narrow) / 104 END
                  AS trend
    FROM inputs
    WINDOW series AS (PARTITION BY store_number, category_name, input ORDER BY t),
           wide AS (series ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING),
           narrow AS (series ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
), seasons AS (
    SELECT store_number, category_name, input, phase,
           avg(x - trend) - avg(avg(x - trend))
               OVER (PARTITION BY store_number, category_name, input)
               AS seasonal
    FROM trends
    GROUP BY store_number, category_name, input, phase
)
SELECT * FROM trends JOIN seasons USING (store_number, category_name, input, phase)
