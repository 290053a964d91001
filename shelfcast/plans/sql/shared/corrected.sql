-- The sale lines after all corrections.
WITH winners AS (
    SELECT DISTINCT ON (line_id) * FROM line_corrections ORDER BY changed_at DESC, change_id DESC
)
SELECT * EXCLUDE (item_description, loaded_at), false AS is_corrected
FROM invoice_lines ANTI JOIN winners USING (line_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, is_deleted), true AS is_corrected
FROM winners WHERE NOT is_deleted
