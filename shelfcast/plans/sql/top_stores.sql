SELECT store_number, store_name, city, sum(sale_dollars)::DECIMAL(18, 2) AS total_sales
FROM invoice_lines
WHERE date >= '2020-01-01'
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, store_number NULLS LAST, store_name NULLS LAST,
         city NULLS LAST
LIMIT 10
