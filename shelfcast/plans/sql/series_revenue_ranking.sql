-- uses: year_lines
WITH series AS (
    SELECT store_number, category_name, sum(dollars)::DECIMAL(18, 2) AS total_sales
    FROM year_lines GROUP BY ALL HAVING total_sales > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS overall_rank,
           sum(total_sales) OVER best_first AS through, sum(total_sales) OVER () AS everything
    FROM series
    WINDOW best_first AS (ORDER BY total_sales DESC, store_number, category_name)
)
SELECT store_number, category_name, total_sales, overall_rank,
       rank() OVER (PARTITION BY category_name ORDER BY overall_rank) AS category_rank,
       through::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (through - total_sales) < 80 * everything THEN 'A'
            WHEN 100 * (through - total_sales) < 95 * everything THEN 'B'
            ELSE 'C' END AS revenue_tier
FROM ranked
