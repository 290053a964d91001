SELECT store_number, store_name, (row_number() OVER arrival)::INT AS name_number,
       lag(store_name) OVER arrival AS previous_name, first_loaded_at,
       EXISTS (
           FROM name_exclusions rule
           WHERE rule.store_number = seen.store_number AND rule.store_name = seen.store_name
       ) AS is_excluded
FROM (
    SELECT store_number, store_name, min(loaded_at) AS first_loaded_at
    FROM invoice_lines
    WHERE store_number IS NOT NULL AND store_name IS NOT NULL
    GROUP BY ALL
) seen
WINDOW arrival AS (PARTITION BY store_number ORDER BY first_loaded_at, store_name)
QUALIFY name_number > 1
