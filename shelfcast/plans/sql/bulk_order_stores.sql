WITH orders AS (
    SELECT store_number, date_trunc('week', date)::DATE AS week, sum(sale_dollars) AS amount
    FROM invoice_lines
    WHERE year(date) BETWEEN 2017 AND 2024 AND store_number IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
), stores AS (
    SELECT store_number, count(*) AS order_weeks, (max(week) - min(week)) // 7 + 1 AS span_weeks,
           median(amount::DOUBLE) AS median_order, list(amount ORDER BY amount DESC) AS amounts
    FROM orders GROUP BY ALL
)
SELECT * EXCLUDE (amounts),
       list_sum(amounts[:(span_weeks + 9) // 10])::DOUBLE / list_sum(amounts)::DOUBLE AS top_share,
       span_weeks >= 26 AND top_share >= 0.5 AS is_bulk
FROM stores
