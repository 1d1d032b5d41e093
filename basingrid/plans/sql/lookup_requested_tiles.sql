-- uses: requests
SELECT * EXCLUDE (heatmap_pluvial, heatmap_fluvial, threshold_runoff)
FROM terrain_tiles SEMI JOIN (FROM requests WHERE kind = 'score') USING (huc, idx_0, idx_1)
