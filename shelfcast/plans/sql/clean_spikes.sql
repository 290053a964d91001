-- uses: despiked
SELECT week_start, store_number, category_name, weekly_sales,
       middle / 100 AS local_median, is_spike, cleaned / 100 AS cleaned_sales
FROM despiked
