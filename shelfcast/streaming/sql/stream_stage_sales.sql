-- uses: kept_lines
SELECT date, store_number, canonical_name AS store_name, city, county, category_name,
       bottles_sold, sale_dollars, volume_sold_liters
FROM kept_lines
