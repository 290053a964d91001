-- Lines of the chosen years, stores and categories.
-- uses: year_lines
SELECT *
FROM year_lines
SEMI JOIN store_roster USING (store_number)
SEMI JOIN category_scope USING (category_name)
