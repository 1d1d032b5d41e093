-- uses: tile_versions
SELECT * FROM tile_versions
QUALIFY row_number() OVER (PARTITION BY huc, idx_0, idx_1 ORDER BY version DESC, change_id DESC) = 1
    AND op = 'put'
