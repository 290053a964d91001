-- uses: kept_lines
SELECT store_number, canonical_name AS store_name, category_name, 2922::BIGINT AS total_rows,
       DATE '2017-01-01' AS earliest, DATE '2024-12-31' AS latest,
       sum(sales)::DECIMAL(18, 2) AS total_sales,
       2922 - count(*) FILTER (sales != 0) AS zero_sales_days
FROM (
    SELECT store_number, canonical_name, category_name, date, sum(dollars) AS sales
    FROM kept_lines GROUP BY ALL
)
GROUP BY ALL
ORDER BY store_number, category_name
