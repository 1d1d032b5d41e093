-- uses: tile_versions
SELECT change_id, huc, idx_0, idx_1,
       len([a FOR a IN arrays IF a IS NULL]) AS n_null,
       len([a FOR a IN arrays IF len(a) <> dims[1] * dims[2]]) AS n_wrong
FROM (SELECT *, list_value(*COLUMNS('twi|local$')) AS arrays FROM tile_versions)
