SELECT huc FROM terrain_tiles WHERE idx_0 = 0 AND idx_1 = 0
