SELECT min(date) AS earliest_date, max(date) AS latest_date, count(*) AS total_rows,
       count(DISTINCT store_number) AS total_stores,
       count(DISTINCT category_name) AS total_categories,
       (sum(sale_dollars) * 0.000000001)::DECIMAL(18, 2) AS total_sales_billions
FROM invoice_lines
