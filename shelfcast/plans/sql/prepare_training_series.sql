-- uses: decomposed
SELECT week_start, store_number, category_name, weekly_sales, cleaned / 100 AS cleaned_sales,
       x AS adjusted_sales, seasonal, x - seasonal AS prepared_sales
FROM decomposed
WHERE input = 'cleaned'
