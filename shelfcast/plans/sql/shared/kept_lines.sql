-- Staged lines that no exclusion removes, with their store's roster entry.
-- uses: staged
SELECT *
FROM staged line
JOIN store_roster USING (store_number)
WHERE NOT EXISTS (
    SELECT 1 FROM name_exclusions rule
    WHERE rule.store_number = line.store_number
      AND (rule.store_name = line.store_name OR line.store_name IS NULL)
)
