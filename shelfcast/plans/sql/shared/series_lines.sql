-- Lines that have a date and belong to a series, with their week and a non-null amount.
SELECT *, date_trunc('week', date)::DATE AS week_start, coalesce(sale_dollars, 0) AS dollars
FROM invoice_lines
WHERE date IS NOT NULL AND store_number IS NOT NULL AND category_name IS NOT NULL
