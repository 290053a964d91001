-- uses: year_lines
WITH graded AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain, unnest([2922, 419, 96])::BIGINT AS periods
    FROM year_lines
), sums AS (
    SELECT store_number, category_name, grain, periods, date_trunc(grain, date),
           sum(dollars) AS sales
    FROM graded GROUP BY ALL
)
SELECT store_number, category_name, grain, periods,
       periods - count(*) FILTER (sales != 0) AS zero_periods,
       count(*) FILTER (sales < 0) AS negative_periods, zero_periods / periods AS zero_share
FROM sums
GROUP BY store_number, category_name, grain, periods
