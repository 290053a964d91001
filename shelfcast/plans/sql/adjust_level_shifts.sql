-- uses: rebased
SELECT week_start, store_number, category_name, weekly_sales, size IS NOT NULL AS is_shift,
       coalesce(size, 0) / 100 AS shift_size, adjusted / 100 AS adjusted_sales
FROM rebased
WHERE input = 'raw'
