-- uses: cells
SELECT huc, idx_0, idx_1, local_pos, COLUMNS('twi|local$') FROM cells
