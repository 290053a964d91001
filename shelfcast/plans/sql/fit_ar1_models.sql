-- uses: ar1_models
SELECT * EXCLUDE (cutoff_week) FROM ar1_models WHERE cutoff_week = '2024-09-30'
