-- uses: staged
SELECT * EXCLUDE (line_id, item_description, loaded_at, week_start, dollars) FROM staged
