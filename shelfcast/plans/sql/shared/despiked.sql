-- The Hampel filter on the training weeks, in cents.
-- uses: training
WITH windows AS (
    SELECT *, list(cents) OVER nearby AS around, median(cents) OVER nearby AS middle
    FROM training
    WINDOW nearby AS (PARTITION BY store_number, category_name ORDER BY t
                      ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
), spread AS (
    SELECT * EXCLUDE (around), list_median([abs(v - middle) FOR v IN around]) AS mad FROM windows
)
SELECT *, mad > 0 AND 10000 * abs(cents - middle) > 44478 * mad AND has_holiday = 0 AS is_spike,
       CASE WHEN is_spike THEN middle ELSE cents END AS cleaned
FROM spread
