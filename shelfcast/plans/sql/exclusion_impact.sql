SELECT rule.store_number, rule.store_name,
       count(*) FILTER (line.store_name = rule.store_name) AS matched_lines,
       coalesce(sum(sale_dollars) FILTER (line.store_name = rule.store_name), 0)::DECIMAL(18, 2)
           AS matched_sales,
       count(line_id) FILTER (line.store_name IS NULL) AS unnamed_lines,
       coalesce(sum(sale_dollars) FILTER (line.store_name IS NULL), 0)::DECIMAL(18, 2)
           AS unnamed_sales
FROM (SELECT DISTINCT store_number, store_name FROM name_exclusions) rule
LEFT JOIN invoice_lines line
       ON line.store_number = rule.store_number AND year(date) BETWEEN 2017 AND 2024
GROUP BY ALL
