-- uses: corrected
SELECT date, store_number, category_name,
       coalesce(sum(sale_dollars), 0)::DECIMAL(18, 2) AS daily_sales, count(*) AS line_count
FROM (
    SELECT * FROM invoice_lines WHERE year(date) != 2023
    UNION ALL BY NAME
    SELECT * FROM corrected WHERE year(date) = 2023
)
WHERE store_number IS NOT NULL AND category_name IS NOT NULL
GROUP BY ALL
