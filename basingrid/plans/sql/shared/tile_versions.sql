-- Every state that a tile has had, the stored table being version 0.
SELECT NULL::BIGINT AS change_id, 0::BIGINT AS version, 'put' AS op, * FROM terrain_tiles
UNION ALL BY NAME
SELECT DISTINCT ON (change_id) * FROM tile_changes
