-- uses: staged
SELECT store_number, store_name, category_name, count(*) AS total_rows,
       min(date) AS earliest, max(date) AS latest, sum(sale_dollars)::DECIMAL(18, 2) AS total_sales
FROM staged
GROUP BY ALL
ORDER BY store_number, category_name, store_name NULLS FIRST
