WITH names AS (
    SELECT store_number, store_name, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT date) AS days_seen,
           coalesce(sum(sale_dollars), 0)::DECIMAL(18, 2) AS total_sales
    FROM invoice_lines
    WHERE date IS NOT NULL AND store_number IS NOT NULL AND store_name IS NOT NULL
    GROUP BY ALL
), labelled AS (
    SELECT *, days_seen = 1 AND max(days_seen) OVER (PARTITION BY store_number) > 1 AS is_stray
    FROM names
), proposals AS (
    SELECT store_number,
           first(store_name ORDER BY last_date DESC, days_seen DESC, store_name) AS proposed_name
    FROM labelled WHERE NOT is_stray GROUP BY ALL
)
SELECT labelled.* EXCLUDE (is_stray),
       CASE WHEN is_stray THEN 'stray' WHEN store_name = proposed_name THEN 'current'
            ELSE 'former' END AS name_role,
       proposed_name
FROM labelled JOIN proposals USING (store_number)
