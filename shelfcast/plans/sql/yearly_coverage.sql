SELECT category_name, year(date)::INT AS year, count(DISTINCT store_number) AS active_stores,
       count(DISTINCT date) AS trading_days, sum(sale_dollars)::DECIMAL(18, 2) AS annual_sales
FROM invoice_lines SEMI JOIN category_scope USING (category_name)
GROUP BY ALL
ORDER BY category_name, year NULLS FIRST
