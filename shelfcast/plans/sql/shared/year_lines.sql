-- Series lines of the chosen years.
-- uses: series_lines
SELECT * FROM series_lines WHERE year(date) BETWEEN 2017 AND 2024
