-- Level shifts in cents, of the raw weeks (input 'raw') and of the despiked ones ('cleaned').
-- uses: despiked
WITH inputs AS (
    SELECT *, unnest(['raw', 'cleaned']) AS input, unnest([cents, cleaned]) AS v FROM despiked
), gaps AS (
    SELECT *, (sum(v) OVER ahead - sum(v) OVER behind) / 13 AS gap,
           sqrt((var_pop(v) OVER ahead + var_pop(v) OVER behind) / 2) AS noise
    FROM inputs
    WINDOW series AS (PARTITION BY store_number, category_name, input ORDER BY t),
           ahead AS (series ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING),
           behind AS (series ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
), candidates AS (
    SELECT store_number, category_name, input, t, gap AS size
    FROM gaps
    WHERE t BETWEEN 14 AND 393 AND abs(gap) > 3 * noise
), shifts AS (
    SELECT * FROM candidates own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates rival
        WHERE (rival.store_number, rival.category_name, rival.input)
              = (own.store_number, own.category_name, own.input)
          AND abs(rival.t - own.t) <= 12
          AND (abs(rival.size), -rival.t) > (abs(own.size), -own.t)
    )
)
SELECT *, v + coalesce(sum(size) OVER later, 0) AS adjusted
FROM inputs LEFT JOIN shifts USING (store_number, category_name, input, t)
WINDOW later AS (PARTITION BY store_number, category_name, input ORDER BY t
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
