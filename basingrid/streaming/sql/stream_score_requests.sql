-- uses: tile_answers
SELECT * EXCLUDE (prediction) FROM tile_answers
