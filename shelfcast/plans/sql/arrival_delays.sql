WITH delays AS (
    SELECT year(date)::INT AS year,
           greatest((loaded_at::DATE - date_trunc('week', date)::DATE) // 7, 0)::INT AS weeks_later,
           count(*) AS line_count, coalesce(sum(sale_dollars), 0)::DECIMAL(18, 2) AS total_sales
    FROM invoice_lines
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(line_count) OVER (PARTITION BY year ORDER BY weeks_later)
          / sum(line_count) OVER (PARTITION BY year) AS arrived_share
FROM delays
