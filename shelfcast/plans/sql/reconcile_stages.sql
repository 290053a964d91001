WITH labelled AS (
    SELECT store_number, sale_dollars,
           CASE WHEN date IS NULL OR store_number IS NULL OR category_name IS NULL THEN 'no_key'
                WHEN year(date) NOT BETWEEN 2017 AND 2024 THEN 'other_year'
                WHEN store_number NOT IN (SELECT store_number FROM store_roster) THEN 'other_store'
                WHEN category_name NOT IN (FROM category_scope) THEN 'other_category'
                WHEN EXISTS (
                    SELECT 1 FROM name_exclusions rule
                    WHERE rule.store_number = line.store_number
                      AND (rule.store_name = line.store_name OR line.store_name IS NULL)
                ) THEN 'excluded_name'
                WHEN store_number IN (SELECT store_number FROM store_roster WHERE NOT is_modelled)
                    THEN 'not_modelled'
                WHEN date NOT BETWEEN '2017-01-02' AND '2024-12-29' THEN 'edge_week'
                WHEN date <= '2024-10-06' THEN 'training'
                ELSE 'holdout' END AS outcome
    FROM invoice_lines line
)
SELECT outcome, count(*) AS line_count, count(DISTINCT store_number) AS store_count,
       coalesce(sum(sale_dollars), 0)::DECIMAL(18, 2) AS total_sales
FROM labelled
GROUP BY ALL
