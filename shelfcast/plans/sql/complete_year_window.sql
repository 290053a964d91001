WITH years AS (
    SELECT category_name, year(date)::INT AS year,
           count(DISTINCT date) >= 0.8 * max(count(DISTINCT date)) OVER (PARTITION BY category_name)
               AS is_complete
    FROM invoice_lines
    WHERE date IS NOT NULL AND category_name IS NOT NULL
    GROUP BY category_name, year
), runs AS (
    SELECT category_name, min(year) AS first_year, max(year) AS last_year
    FROM (
        SELECT *, year - rank() OVER (PARTITION BY category_name ORDER BY year) AS run
        FROM years WHERE is_complete
    )
    GROUP BY category_name, run
)
SELECT category_name, first_year, last_year,
       (count(*) FILTER (is_complete))::INT AS complete_years, count(*)::INT AS years_seen
FROM (SELECT DISTINCT ON (category_name) * FROM runs
    ORDER BY first_year - last_year, last_year DESC)
JOIN years USING (category_name)
GROUP BY ALL
