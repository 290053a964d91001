-- uses: corrected
SELECT * FROM corrected
