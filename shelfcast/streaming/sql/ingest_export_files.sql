WITH records AS (
    SELECT file_name, raw_text,
           regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),){9}') AS has_nine_fields,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM export_rows
    WHERE raw_text != '' AND raw_text NOT LIKE 'date,%'
), labelled AS (
    SELECT *, has_nine_fields
           AND (fields[1] IS NULL OR regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
                AND coalesce(year(try_cast(fields[1] AS DATE)) > 0, false))
           AND (fields[7] IS NULL OR regexp_full_match(fields[7], '-?\d+')
                AND try_cast(fields[7] AS BIGINT) IS NOT NULL)
           AND regexp_full_match(coalesce(fields[8], '0'), '-?\d{1,16}(\.\d\d?)?')
           AND regexp_full_match(coalesce(fields[9], '0'), '-?\d{1,16}(\.\d\d?)?') AS is_good,
           if(is_good, fields, NULL) AS good
    FROM records
)
SELECT file_name, is_good, good[1]::DATE AS date, good[2] AS store_number, good[3] AS store_name,
       good[4] AS city, good[5] AS county, good[6] AS category_name,
       good[7]::BIGINT AS bottles_sold,
       good[8]::DECIMAL(18, 2) AS sale_dollars, good[9]::DECIMAL(18, 2) AS volume_sold_liters,
       if(is_good, NULL, raw_text) AS raw_text
FROM labelled
