SELECT category_name, sum(sale_dollars)::DECIMAL(18, 2) AS total_sales,
       sum(bottles_sold)::BIGINT AS total_bottles
FROM invoice_lines
WHERE date >= '2020-01-01'
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, category_name NULLS LAST
LIMIT 10
