-- uses: version_cells
SELECT * FROM version_cells WHERE change_id IS NULL
