-- uses: residuals
WITH errors AS (
    SELECT store_number, category_name, t,
           u - phi * u1 - avg(u - phi * u1) OVER (PARTITION BY store_number, category_name) AS e
    FROM residuals
    WHERE cutoff_week = '2024-09-30' AND t > 1
), products AS (
    SELECT now.store_number, now.category_name, k, sum(now.e * earlier.e) AS product
    FROM (SELECT *, unnest(range(13)) AS k FROM errors) now
    JOIN errors earlier ON earlier.store_number = now.store_number
                       AND earlier.category_name = now.category_name AND earlier.t = now.t - k
    GROUP BY ALL
)
SELECT store_number, category_name,
       coalesce(404 * 406 * sum(product ** 2 / (404 - k)) FILTER (k > 0)
                / nullif(arg_min(product, k) ** 2, 0), 0) AS ljung_box,
       ljung_box <= 19.675 AS is_white
FROM products
GROUP BY store_number, category_name
