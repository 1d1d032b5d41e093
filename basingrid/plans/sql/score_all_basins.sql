-- uses: tile_scores
SELECT * EXCLUDE (prediction) FROM tile_scores
