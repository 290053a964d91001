-- uses: corrected
SELECT date_trunc('week', date)::DATE AS week_start, store_number, category_name,
       coalesce(sum(old), 0)::DECIMAL(18, 2) AS old_sales,
       coalesce(sum(new), 0)::DECIMAL(18, 2) AS new_sales,
       (new_sales - old_sales)::DECIMAL(18, 2) AS sales_change
FROM (
    SELECT date, store_number, category_name, sale_dollars AS old FROM invoice_lines
    UNION ALL BY NAME
    SELECT date, store_number, category_name, sale_dollars AS new FROM corrected
)
WHERE date IS NOT NULL AND store_number IS NOT NULL AND category_name IS NOT NULL
GROUP BY week_start, store_number, category_name
HAVING sales_change != 0
