-- uses: year_lines
WITH spans AS (
    SELECT store_number, category_name, min(date) AS opened, max(date) - min(date) + 1 AS days
    FROM year_lines GROUP BY ALL
), days AS (
    SELECT date, store_number, category_name, sum(dollars) AS sales
    FROM (SELECT *, opened + unnest(range(days))::INT AS date FROM spans)
    LEFT JOIN year_lines USING (date, store_number, category_name)
    GROUP BY ALL
)
SELECT date, store_number, canonical_name AS store_name, category_name,
       coalesce(sales, 0)::DECIMAL(18, 2) AS daily_sales,
       (date - max(date) FILTER (sales IS NOT NULL)
                   OVER (PARTITION BY store_number, category_name ORDER BY date))::INT
           AS days_since_line
FROM days LEFT JOIN store_roster USING (store_number)
