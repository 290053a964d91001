-- The training weeks of the series that have lines in them.
-- uses: all_weeks
SELECT * FROM all_weeks WHERE t <= 405 AND opened <= '2024-09-30'
