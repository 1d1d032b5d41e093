-- uses: pixels, cells
SELECT huc, gx, gy, twi FROM pixels JOIN cells USING (huc, idx_0, idx_1, local_pos)
