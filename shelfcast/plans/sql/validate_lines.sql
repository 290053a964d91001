SELECT date_trunc('month', loaded_at)::DATE AS load_month,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN regexp_full_match(coalesce(store_number, ''), ' *') THEN 'no_store'
            WHEN regexp_full_match(coalesce(category_name, ''), ' *') THEN 'no_category'
            WHEN bottles_sold IS NULL OR sale_dollars IS NULL OR volume_sold_liters IS NULL
                THEN 'no_measure'
            WHEN (bottles_sold > 0 AND sale_dollars < 0) OR (bottles_sold < 0 AND sale_dollars > 0)
                THEN 'sign_conflict'
            ELSE 'valid' END AS verdict,
       count(*) AS line_count, coalesce(sum(sale_dollars), 0)::DECIMAL(18, 2) AS total_sales
FROM invoice_lines
GROUP BY ALL
