-- uses: decomposed
SELECT week_start, store_number, category_name, weekly_sales, phase, trend, seasonal,
       x - trend - seasonal AS remainder
FROM decomposed
WHERE input = 'raw'
